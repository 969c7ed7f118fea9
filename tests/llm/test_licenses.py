import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise
from pathlib import Path

from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_rows_equal, rows
from tickweir.llm import jobs, licenses
from tickweir.llm.license_matching import LicenseMatcher
from tickweir.llm.license_templates import FULL_TEXTS, TEMPLATES

FILES_SCHEMA = "doc_id BIGINT, path STRING, text STRING"
LICENSE_TEXTS = dict(reversed(TEMPLATES))


def format_as_comment(text: str, prefix: str) -> str:
    return textwrap.indent(textwrap.fill(text, 60), prefix)


def test_similarity_matches_reference_tfidf_cosine(spark):
    def count_terms(text: str) -> Counter:
        words = re.findall(r"[^\W_]+", text.lower())
        return Counter(words + [" ".join(pair) for pair in pairwise(words)])

    doc_freq = Counter(term for _, text in TEMPLATES for term in count_terms(text))
    idf = {
        term: 1 + math.log((1 + len(TEMPLATES)) / (1 + n))
        for term, n in doc_freq.items()
    }

    def vectorize(text: str) -> dict:
        weights = {
            term: (1 + math.log(n)) * idf.get(term, 1)
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(text: str) -> tuple:
        query = vectorize(text)
        return max(
            (sum(w * query.get(t, 0) for t, w in vectorize(template).items()), name)
            for name, template in TEMPLATES
        )

    texts = [
        LICENSE_TEXTS["MIT"][:700],
        f"(c) 2020 A. Person {LICENSE_TEXTS['BSD-3-Clause']}",
        "under the Apache license, I think",
    ]
    passages_df = spark.createDataFrame(
        [*enumerate(texts), (9, "zzz")], ["passage", "text"]
    )
    result_df = (
        LicenseMatcher(licenses.load_standard_templates(spark))
        .closest(passages_df)
        .select("passage", "similarity", "license")
    )
    assert_rows_equal(
        result_df, [(n, *find_best_match(text)) for n, text in enumerate(texts)], 1e-7
    )


def test_files_use_declared_license_or_inherit_from_nearest_directory(
    spark, no_broadcasts
):
    code = "\nint main() {}\n"
    root_license = ("MIT", "directory", "app/LICENSE.txt")
    no_license = None, None, None
    declared_cases = [
        (
            "app/LICENSE.txt",
            f"Copyright (c) 2020 A. Person\n\n{LICENSE_TEXTS['MIT']}",
            "MIT",
        ),
        (
            "app/vendor/COPYING",
            f"Copyright B\nAll rights reserved.\n\n{LICENSE_TEXTS['BSD-3-Clause']}",
            "BSD-3-Clause",
        ),
        (
            "app/closed/LICENCE",
            "Ask the owner before you use any of this.",
            licenses.UNRECOGNIZED,
        ),
        ("app/empty/LICENSE", None, licenses.UNRECOGNIZED),
        ("dual/LICENSE-APACHE", LICENSE_TEXTS["Apache-2.0"], "Apache-2.0"),
        ("dual/LICENSE-BSD", LICENSE_TEXTS["BSD-2-Clause"], "BSD-2-Clause"),
        (
            "app/a.c",
            f"/*\n * Copyright 2021 C\n *\n{format_as_comment(LICENSE_TEXTS['GPL-2.0'], ' * ')}\n */{code}",
            "GPL-2.0",
        ),
        (
            "app/b.py",
            f"#!/bin/python\n{format_as_comment(LICENSE_TEXTS['LGPL-3.0'], '# ')}{code}",
            "LGPL-3.0",
        ),
        ("app/c.rs", f"// SPDX-License-Identifier: MPL-2.0{code}", "MPL-2.0"),
        (
            "app/long.txt",
            f"{generate_text(40_000, 1)}\nLicenced under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
        ),
        (None, "(c) 2019 D. All rights reserved.", "LicenseRef-Proprietary"),
    ]
    undeclared_cases = [
        ("app/src/deep/x.c", code, root_license),
        (
            "./app//vendored/x.c",
            "He lost his licence under the old bridge.",
            root_license,
        ),
        ("app/license.py", None, root_license),
        (
            "app/vendor/lib/x.c",
            "# a comment\n" * 20_000,
            ("BSD-3-Clause", "directory", "app/vendor/COPYING"),
        ),
        (
            "app/closed/x.c",
            "",
            (licenses.UNRECOGNIZED, "directory", "app/closed/LICENCE"),
        ),
        (
            "dual/x.c",
            code,
            ("Apache-2.0 AND BSD-2-Clause", "directory", "dual/LICENSE-APACHE"),
        ),
        *(
            (path, code, no_license)
            for path in ("application/x.c", "x.c", "", "/", None)
        ),
    ]
    cases = [
        (path, text, (name, "file", path)) for path, text, name in declared_cases
    ] + undeclared_cases
    cases = [(n, *case) for n, case in enumerate(cases, 100)]
    cases += [(n, "app/odd", text, root_license) for n, text in EDGE_CASE_DOCUMENTS]
    result_df = licenses.scan(
        documents(spark, [case[:3] for case in cases], FILES_SCHEMA)
    ).drop("similarity")
    assert_rows_equal(
        result_df, [(doc_id, path, *expected) for doc_id, path, _, expected in cases]
    )


def test_detects_line_wrapped_license_anywhere_in_file(spark):
    # The files and their copyright holder are synthetic test data.
    clauses = re.split(
        r" (?=\d\. |This software is)",
        LICENSE_TEXTS["BSD-3-Clause"].replace("copyright holder", "author"),
    )
    bsd = "Copyright (c) A. Person\nAll rights reserved.\n\n" + "\n\n".join(
        format_as_comment(clause, "") for clause in clauses
    )
    before = generate_text(40_000, 1)
    after = generate_text(500, 2)
    cases = [
        ("docstring.py", f'"""\n{bsd}\n"""\n{after}', "BSD-3-Clause"),
        (
            "after_docstring.py",
            f'"""A module."""\n{textwrap.indent(bsd, "# ")}\n{after}',
            "BSD-3-Clause",
        ),
        (
            "page.php",
            f"<?php\n/*\n{textwrap.indent(bsd, ' * ')}\n */\n{after}",
            "BSD-3-Clause",
        ),
        ("end.txt", f"{before}\n\n{bsd}", "BSD-3-Clause"),
        (
            "spaced.txt",
            f"{after}\n\n{bsd}".replace("\n\n", "\n\n\n\n").replace("\n", "\r\n"),
            "BSD-3-Clause",
        ),
        ("run_on.txt", f"{before}\n{bsd}\n{after}", "BSD-3-Clause"),
        (
            "middle.txt",
            f"A licence\n{before}\n{format_as_comment(LICENSE_TEXTS['MIT'], '')}\n{after}",
            "MIT",
        ),
        (
            "notice.txt",
            f"{after}\n\n{format_as_comment(LICENSE_TEXTS['MPL-2.0'], '')}\n\n{after}",
            "MPL-2.0",
        ),
        (
            "script.sh",
            f"ls dir/*\n{format_as_comment(LICENSE_TEXTS['GPL-3.0'], '# ')}\n{after}",
            "GPL-3.0",
        ),
        ("LICENSE", LICENSE_TEXTS["ISC"], "ISC"),
    ]
    result_df = licenses.scan(
        documents(spark, [(1, path, text) for path, text, _ in cases], FILES_SCHEMA)
    )
    assert {row.path: (row.license, row.origin) for row in result_df.collect()} == {
        path: (name, "file") for path, _, name in cases
    }


def test_recognizes_published_licenses_and_distinguishes_variants(spark):
    license_dir = Path(licenses.__file__).with_name("license_texts")
    published = {
        path.stem: path.read_text(encoding="utf-8")
        for path in license_dir.glob("*.txt")
    }
    assert len(published) == 8
    # These variants of the published texts are synthetic test data.
    variants = [
        ("CC0-1.0", "CC0 1.0 Universal"),
        ("CC0-1.0", published["CC0-1.0"].partition("Statement of Purpose")[2]),
        ("GPL-3.0", " ".join(published["GPL-3.0"].split())),
        (
            "AGPL-3.0",
            re.sub("(?i)GNU General", "GNU Affero General", published["GPL-3.0"]),
        ),
        (
            "CC-BY-NC-4.0",
            published["CC-BY-SA-4.0"].replace("ShareAlike", "NonCommercial"),
        ),
    ]
    cases = list(enumerate([*published.items(), *variants]))
    files = [
        row
        for n, (_, text) in cases
        for row in ((n, f"{n}/LICENSE", text), (n, f"{n}/src/x.c", ""))
    ]
    result_df = licenses.scan(documents(spark, files, FILES_SCHEMA)).select(
        "doc_id", "license", "origin"
    )
    assert_rows_equal(
        result_df,
        [
            (n, name, origin)
            for n, (name, _) in cases
            for origin in ("file", "directory")
        ],
    )


def test_detected_license_is_never_more_permissive_than_declared(spark):
    # The files are synthetic test data.
    notices = {
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0",
        "Licensed under the GNU General Public License": "NOASSERTION",
        "// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT": "GPL-2.0 AND MIT",
        "/* SPDX-License-Identifier: MIT AND BUSL-1.1 */": "MIT AND NOASSERTION",
        **{
            f"# SPDX-License-Identifier: {name}": "NOASSERTION"
            for name in ("BUSL-1.1", "SSPL-1.0", "EPL-2.0")
        },
    }
    directory_cases = [
        (
            "LICENSE",
            f"{LICENSE_TEXTS['MIT']}\n\n{FULL_TEXTS['GPL-3.0']}",
            "GPL-3.0 AND MIT",
        ),
        (
            "LICENSE",
            f"{FULL_TEXTS['MPL-2.0']}\n\n{LICENSE_TEXTS['BSD-2-Clause']}",
            "BSD-2-Clause AND MPL-2.0",
        ),
        (
            "LICENSE",
            f"{LICENSE_TEXTS['MIT']}\n\n{LICENSE_TEXTS['GPL-2.0']}",
            "GPL-2.0 AND MIT",
        ),
        *(
            (name, LICENSE_TEXTS["ISC"], "ISC")
            for name in ("ISC-LICENSE", "LICENSE.ISC", "mit-license.txt")
        ),
        ("license_check.py", LICENSE_TEXTS["ISC"], "MIT"),
    ]
    cases = [
        ("LICENSE", LICENSE_TEXTS["MIT"], "MIT"),
        *(("x.c", text, name) for text, name in notices.items()),
    ]
    cases += [(f"{n}/x.c", "", name) for n, (_, _, name) in enumerate(directory_cases)]
    files = [(n, path, text) for n, (path, text, _) in enumerate(cases)]
    files += [
        (None, f"{n}/{name}", text) for n, (name, text, _) in enumerate(directory_cases)
    ]
    result_df = licenses.scan(documents(spark, files, FILES_SCHEMA)).dropna(
        subset="doc_id"
    )
    assert rows(result_df, "doc_id", "license") == [
        (n, name) for n, (_, _, name) in enumerate(cases)
    ]


def test_prefilter_keeps_all_matches_and_prunes_ordinary_text(spark):
    rng = random.Random(0)
    matcher = LicenseMatcher(licenses.load_standard_templates(spark), 0.7)
    partial_templates = [
        [word for word in text.split() if rng.random() < keep_rate]
        for _, text in TEMPLATES
        for keep_rate in (0.5, 0.8)
    ]
    texts = [
        *map(" ".join, partial_templates),
        *(
            f"It is in the {generate_text(80, seed)} and of a kind."
            for seed in range(50)
        ),
    ]
    passages_df = spark.createDataFrame(list(enumerate(texts)), ["passage", "text"])
    flagged_df = passages_df.withColumn("hopeful", matcher.may_reach(F.col("text")))
    candidates = set(rows(flagged_df.filter("hopeful"), "passage"))
    matches = set(rows(matcher.closest(passages_df), "passage"))
    assert (
        len(matches) > 50
        and matches <= candidates
        and max(candidates) < (len(partial_templates),)
    )


def test_detects_non_english_notice(spark):
    notice = "Dieses Werk darf frei kopiert und weitergegeben werden"
    files = [
        (1, "a.c", f"// {notice}.\nint x;"),
        (2, "b.txt", f"{generate_text(500, 1)}\n{notice}\n{generate_text(500, 2)}"),
    ]
    templates_df = spark.createDataFrame([("Frei", notice)], ["license", "text"])
    result_df = licenses.scan(documents(spark, files, FILES_SCHEMA), templates_df)
    assert rows(result_df, "doc_id", "license") == [(1, "Frei"), (2, "Frei")]


def test_job_inherits_licenses_only_when_path_column_exists(spark, tmp_path):
    files_df = documents(
        spark,
        [(1, "LICENSE", "Released under the MIT License."), (2, "a.c", "")],
        FILES_SCHEMA,
    )
    for name, docs_df, inherited_license in [
        ("with", files_df, "MIT"),
        ("without", files_df.drop("path"), None),
    ]:
        docs_df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        result_df = jobs.scan_licenses(spark, f"{tmp_path}/{name}")
        assert rows(result_df, "doc_id", "license") == [
            (1, "MIT"),
            (2, inherited_license),
        ]


def test_custom_template_license_is_inherited_from_root(spark):
    templates_df = documents(
        spark,
        [("Tea", "Licensed for a cup of tea"), (None, None)],
        "license STRING, text STRING",
    )
    files_df = documents(
        spark,
        [(1, "LICENSE", "Licensed for a cup of tea!"), (2, "a/b", ""), (3, "c", "")],
        FILES_SCHEMA,
    )
    result_df = licenses.scan(files_df, templates_df).select(
        "doc_id", "license", "similarity"
    )
    assert_rows_equal(result_df, [(doc_id, "Tea", 1.0) for doc_id in (1, 2, 3)])


def test_empty_input_returns_no_rows(spark):
    assert licenses.scan(documents(spark, [], FILES_SCHEMA)).collect() == []
