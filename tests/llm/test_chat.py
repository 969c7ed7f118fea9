import hashlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, load_recorded_rows
from tests.support import assert_rows_equal, get_data_dir
from tickweir.llm import chat, chat_audit, jobs
from tickweir.llm.templates import Node, Template, TemplateError, fold, parse

# All conversations defined in this file are synthetic.
TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
EMPTY_LOOP_TEMPLATE = "{% for m in messages %}{% endfor %}"
TAGGED_TEMPLATE = """{{ bos }}{% set end = '<|end|>' %}
{%- for m in messages -%} {# one line per turn -#}
  <|{{ 'bot' if m['role'] == 'assistant' else m.role | lower }}|>{{ loop.index }}/{{ loop.length ~ ' ' }}
  {%- if m.role in ['assistant', 'tool'] %}{% generation %}{{ m.content | trim + end }}{% endgeneration %}
  {%- elif loop.first and not loop.last %}[{{ m.content }}]
  {%- else %}{{ m.content or '(silence)' }}{{ end }}{% endif %}
{% endfor %}{% if prompt %}<|bot|>{% endif %}"""

adversarial_text = st.lists(
    st.sampled_from(
        ["<turn>", "<say>", "</turn>", "\n", "\\", "<", "/turn>", "😀", "a"]
    )
).map("".join)


def compute_expected_checksums(
    conv_id: int | None, turns: list[tuple[str, str]]
) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    return (
        conv_id,
        len(turns),
        digests[0],
        len(loss_text),
        digests[1],
        len(chat.turn_format().render(turns)[0]),
    )


def test_template_renders_text_and_generation_spans():
    turns = [("System", "Be brief."), ("user", ""), ("assistant", " Hi 😀 <|end|> ")]
    text, spans = chat.ChatFormat(
        TAGGED_TEMPLATE, ["<|"], bos="<s>", prompt=True
    ).render(turns)
    answer = r"Hi 😀 <\|end|><|end|>"
    assert (
        text
        == f"<s><|system|>1/3 [Be brief.]\n<|user|>2/3 (silence)<|end|>\n<|bot|>3/3 {answer}\n<|bot|>"
    )
    assert [text[start:end] for start, end in spans] == [answer]


def test_concatenated_parts_match_full_render():
    chat_format = chat.ChatFormat(TAGGED_TEMPLATE, ["<|"], bos="<s>", prompt=True)
    turns = [("user", "a"), ("assistant", "b")] * 3
    parts = [
        chat_format.render(turns[start : start + 2], start, 6)[0] for start in (0, 2, 4)
    ]
    assert "".join(parts) == chat_format.render(turns)[0]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("{{ 1 + 7 % x - 2 }}", "2"),
        ("{{ (1 + 7) % x == 0 and not x > 5 }}", "True"),
        ("{{ 'a' ~ ' B ' | trim | lower ~ x }}", "ab4"),
        ("{{ x.nothing | default('}}') }}{{ 'no' if x < 0 }}{{ none }}", "}}"),
        (
            "{% for n in [x, 5] %}{% set y = n %}{{ y }}{{ ',' if not loop.last }}{% endfor %}",
            "4,5",
        ),
        ("{{ ['a', \"b\\n\"][x - 3] | replace('b', 'c') }}", "c\n"),
        ("{{ ''.__class__ }}{{ x.__class__.__mro__ }}{{ x['real'] }}", ""),
    ],
)
def test_constant_folding_preserves_output(source, expected):
    assert Template(source + EMPTY_LOOP_TEMPLATE, x=4).render([]) == (expected, [])
    assert Template("{% set x = 4 %}" + source + EMPTY_LOOP_TEMPLATE).render([]) == (
        expected,
        [],
    )


def test_constant_folding_merges_text_and_removes_dead_branches():
    tree = parse(
        "a{{ m if false else name | upper }}{% if on or m %}b{% else %}{{ m }}{% endif %}c"
    )
    assert fold(tree, {"name": "x", "on": True, "false": False}).children == (
        Node("text", "aXbc"),
    )


@pytest.mark.parametrize(
    "source",
    [
        "{{ open('file') }}",
        "{{ __builtins__ }}",
        "{{ 'a' | eval }}",
        "{{ 'a'.upper() }}",
        "{{ 'a' * 99 }}",
        "{{ '%99s' % 'a' }}",
        "{% import os %}",
        "{% if true %}",
        "{% endif %}",
        "{{ 1 ",
        "{{ messages }}",
        "{% set true = 1 %}",
        EMPTY_LOOP_TEMPLATE,
    ],
)
def test_rejects_invalid_or_unsupported_templates(source):
    with pytest.raises(TemplateError):
        Template(EMPTY_LOOP_TEMPLATE + source)


@given(st.lists(st.tuples(st.just("assistant") | adversarial_text, adversarial_text)))
def test_escaping_prevents_turn_marker_injection(turns):
    text, spans = chat.turn_format().render(turns)
    assert chat.parse_turns(text) == turns
    assert all(
        text.count(marker) == len(turns) for marker in chat.TURN_MARKERS.values()
    )
    assistant_texts = [
        content for role, content in turns if role == "assistant" and content
    ]
    assert [chat.unescape(text[start:end]) for start, end in spans] == assistant_texts


def test_formatting_handles_edge_case_rows_and_empty_input(spark):
    long_conversation = [
        ("assistant" if n % 2 else "user", text or "")
        for n, (_, text) in enumerate(EDGE_CASE_DOCUMENTS)
    ]
    turns = [(1, -n, *turn) for n, turn in enumerate(reversed(long_conversation))]
    turns += [
        (2, None, "user", "last"),
        (2, 5, None, None),
        *[(2, 7, "assistant", "twice")] * 2,
    ]
    turns += [(None, 0, "user", "x")]
    expected = {
        1: long_conversation,
        2: [("", ""), *[("assistant", "twice")] * 2, ("user", "last")],
        None: [("user", "x")],
    }
    formatted_df = chat.format_conversations(
        documents(spark, turns, TURNS_SCHEMA), part_turns=4
    )
    assert_rows_equal(
        chat_audit.checksums(formatted_df),
        [compute_expected_checksums(*item) for item in expected.items()],
    )
    assert (
        chat_audit.checksums(
            chat.format_conversations(documents(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize("copies", [1, 500])
def test_large_conversation_is_rendered_in_bounded_parts(spark, fine_slices, copies):
    turns = sorted(
        [(1, n, "assistant", f"text {n}") for n in range(1, 5000)]
        + [(1, 0, "user", "again")] * copies
    )
    formatted_df = chat.format_conversations(
        documents(spark, turns, TURNS_SCHEMA), part_turns=64
    )
    parts = [chat.parse_turns(row.text) for row in sorted(formatted_df.collect())]
    assert max(map(len, parts)) <= 64
    assert [turn for part in parts for turn in part] == [turn[2:] for turn in turns]


def test_recorded_conversations_round_trip(spark):
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        load_recorded_rows("conversations", "conv_id", "turn", "role", "text")
    ):
        expected[conv_id].append((role, text))
    checksums_df = jobs.format_conversations(spark, get_data_dir("sf0.001"))
    assert_rows_equal(
        checksums_df, [compute_expected_checksums(*item) for item in expected.items()]
    )
