"""Default license texts and notices for license scanning, keyed by SPDX identifier."""

from collections.abc import Iterator
from itertools import product

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""

_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Opening paragraphs of the standard source file headers for these licenses.
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at"""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version."""

FULL_TEXTS = {
    "MIT": _MIT,
    "ISC": f"{_ISC_GRANT}, {_ISC_CONDITION}\n{_ISC_DISCLAIMER}",
    "0BSD": f"{_ISC_GRANT}.\n{_ISC_DISCLAIMER}",
    "BSD-2-Clause": f"{_BSD_CLAUSES}\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CLAUSES}\n{_BSD_THIRD_CLAUSE}\n{_BSD_DISCLAIMER}",
}

# Output of ``license_digests`` for the published texts of the long licenses. Three digests cover the full text, the
# text without its appendix, and the terms without their closing line. Regenerate them if the canonical form changes.
LONG_LICENSE_DIGESTS = {
    "Apache-2.0": (
        "03fd76d9d69405ce18cb041999723430c6bbf9b01ca6e7a545a7d4e0e67b14ed",
        "847ae0b61b16b5e3e732eceb27d6422fe2216674a86f32addb36a2f14a54285e",
        "9aea7ea0e5eae240506f81bbce5808e403cbb7b7a468ab550d77090acba17080",
    ),
    "Artistic-1.0-Perl": (
        "04c6140f678f16939dbbdc33c6b6d2a7c4ef25bdf8f18ef3c7d59759a38508b1",
    ),
    "CC0-1.0": ("2fcc0a733ca86eb3d1d620d7edf798a1d8fb5566e70adccc61d5e430c420b60f",),
    "GFDL-1.2-only": (
        "dd6d1819ff4295e7a9946d8b4ee823fb77d4fb177ccff329ad356270c642decc",
    ),
    "GFDL-1.3-only": (
        "54cf7852370dfe8e12d1f281289db80c32bb45bd0e9be397d8e0033e9986efbf",
    ),
    "GPL-1.0-only": (
        "ef17ed89d0d6d1e1095098319e6b86bd6cffbc0a0557b5c9b81a524181618ac4",
        "bec796548bad3eedc6aa937243f24fdf5d8148368c109baaf42a4a04986d298d",
        "1f2212df3479d44ebe3b3a685ba312d4aea5796a604c05133e0b9e495f438cfb",
    ),
    "GPL-2.0-only": (
        "956fe74d3ca427336cd7f70623b03218d40bffe315c3e4379b4641c5903ecbf4",
        "91431aa61e302dc6b6e8f5f1acdb7dc06c8391f137788a3f96107ddfc3d883c6",
        "613f714e672039365389821ca6ecd2f1b977216b455f0129a93fc2f904eec943",
    ),
    "GPL-3.0-only": (
        "6f961faa177a811d8c3ff8190aedd28d07ce8ed1105ff14950f7c482cf951783",
        "34a50beef3338a828353ac47c830bd7d9f660980d4dd340bedcc3a23a243484a",
        "bb79114d522e00505b2d91dfe9329de090f5280fe33d698e8654f37fbbebee03",
    ),
    "LGPL-2.0-only": (
        "b060b0b01ef14146a1fd17e0fe7a45bbed379a23f49d71b5ef9a799bf3699bee",
        "0904b25c8ebc9af567ed958ea8e01b58aecd1341558877e316853b04b2677076",
        "339adb51796b6b2b89ac45601a8513f61d8ec163cec659560d989e6f7a6ea665",
    ),
    "LGPL-2.1-only": (
        "77510436e56ea5665502441451c0b966db23eb2324d75bdad4521ede9dfc44b8",
        "03c338dde85ef92c234e24f98d607975e0f9472a7c04a0371ebde1634d90c2e6",
        "1bedc5f3e2d9b7ae038727eec6da031ec4c848381becd115c07d39ad9a213337",
    ),
    "LGPL-3.0-only": (
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    "MPL-1.1": ("5ef609736e7cad448207f440f9a9f489c1815e320996fc65d9236a511f2d9293",),
    "MPL-2.0": ("56e11cee8021bcbe5c416b7f6bae3fee1fe9a208de6864069c3c2fec8abe4e8f",),
}

_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

_CREATIVE_COMMONS = {
    "CC-BY": "Attribution",
    "CC-BY-SA": "Attribution-ShareAlike",
    "CC-BY-ND": "Attribution-NoDerivatives",
    "CC-BY-NC": "Attribution-NonCommercial",
    "CC-BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)
_NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")


def _iter_license_names() -> Iterator[tuple[str, str]]:
    """Yield (license id, name) for every alias of each license, including the id itself."""
    aliases = {
        **dict.fromkeys(FULL_TEXTS, ()),
        "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
        "MPL-2.0": (
            "Mozilla Public License, Version 2.0",
            "Mozilla Public License 2.0",
        ),
        "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    }
    for base_id, name, version in _GNU_LICENSES:
        aliases[f"{base_id}-only"] = (
            base_id,
            f"{base_id} License",
            f"{name}, version {version}",
            f"{name} v{version}",
        )
        aliases[f"{base_id}-or-later"] = (f"{name}, version {version} or later",)
    for base_id, terms in _CREATIVE_COMMONS.items():
        aliases[f"{base_id}-4.0"] = (
            f"Creative Commons {terms} 4.0 International License",
        )
    for license_id, names in aliases.items():
        yield from (
            (license_id, name) for name in (license_id, f"{license_id} License", *names)
        )


def iter_known_texts() -> Iterator[tuple[str, str]]:
    """Yield (license id, text) for full texts with and without titles, file headers and one-line notices."""
    for license_id, text in FULL_TEXTS.items():
        titles = (
            "",
            f"{license_id} License",
            f"The {license_id} License",
            f"The {license_id} License ({license_id})",
        )
        yield from ((license_id, f"{title}\n{text}") for title in titles)
    yield "Apache-2.0", APACHE_HEADER
    for (base_id, name, version), work in product(
        _GNU_LICENSES, ("program", "library")
    ):
        yield f"{base_id}-or-later", _GNU_HEADER.format(
            work=work, name=name, version=version
        )
    for license_id, name in _iter_license_names():
        yield license_id, f"SPDX-License-Identifier: {name}"
        for prefix_parts in product(_NOTICE_SUBJECTS, _NOTICE_PREFIXES, ("", "the")):
            yield license_id, " ".join((*prefix_parts, name))
    yield RIGHTS_RESERVED, "All rights reserved."
