"""Template texts for common licences and their standard notices, keyed by SPDX identifier."""

from importlib.resources import files

PROPRIETARY_LICENSE_ID = "LicenseRef-Proprietary"

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory
of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. The Software is provided
"as is", without warranty of any kind, express or implied, including but not limited to the warranties of
merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright
holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise,
arising from, out of or in connection with the Software or the use or other dealings in the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
basis, without warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""

# Map each CC BY variant's SPDX suffix to the suffix of its full name.
_CREATIVE_COMMONS_TERMS = {
    "": "",
    "-SA": "-ShareAlike",
    "-NC": "-NonCommercial",
    "-ND": "-NoDerivatives",
    "-NC-SA": "-NonCommercial-ShareAlike",
    "-NC-ND": "-NonCommercial-NoDerivatives",
}

# Opening phrases of one-line notices, and the licence names used in notices and titles.
_GRANT_PHRASES = ("Licensed", "Released", "This work is licensed")
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    **{
        f"CC-BY{id_suffix}-4.0": [
            f"CC BY{id_suffix} 4.0",
            f"Creative Commons Attribution{name_suffix} 4.0 International",
        ]
        for id_suffix, name_suffix in _CREATIVE_COMMONS_TERMS.items()
    },
}

# These licences share most of their wording with one of the full texts, so their titles are used to disambiguate them.
_LICENSE_TITLES = {
    "AGPL-3.0": "GNU Affero General Public License, Version 3, 19 November 2007",
    **{
        spdx: f"{_LICENSE_NAMES[spdx][1]} Public License"
        for spdx in _LICENSE_NAMES
        if spdx.startswith("CC-BY")
    },
}

FULL_TEXTS = {
    spdx: files("tickweir.llm")
    .joinpath("license_texts", f"{spdx}.txt")
    .read_text(encoding="utf-8")
    for spdx in (
        "Apache-2.0",
        "MPL-2.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "CC0-1.0",
        "CC-BY-SA-4.0",
    )
}

TEMPLATES = [
    ("MIT", _MIT),
    ("ISC", _ISC),
    ("BSD-2-Clause", f"{_BSD_TERMS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    ("Apache-2.0", _APACHE),
    ("MPL-2.0", _MOZILLA),
    ("GPL-2.0", _GNU.format("General", 2)),
    ("GPL-3.0", _GNU.format("General", 3)),
    ("LGPL-2.1", _GNU.format("Lesser General", 2.1)),
    ("LGPL-3.0", _GNU.format("Lesser General", 3)),
    ("AGPL-3.0", _GNU.format("Affero General", 3)),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (PROPRIETARY_LICENSE_ID, "Copyright (c). All rights reserved."),
    *(
        (spdx, f"{phrase} under {name}")
        for phrase in _GRANT_PHRASES
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *_LICENSE_TITLES.items(),
    *FULL_TEXTS.items(),
]
