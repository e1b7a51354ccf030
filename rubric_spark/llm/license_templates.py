"""Templates for license detection: full texts of short licenses, headings, file headers, notices and SPDX tags."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class Template:
    """One text variant of a license, labelled with its SPDX identifier.

    A matching passage must contain all ``required`` words and none of the ``excluded`` ones. These are the few words,
    such as a version number or "NonCommercial", that distinguish this license from similar ones.
    """

    license_id: str
    text: str
    required: str = ""
    excluded: str = ""


ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Official license texts, without their copyright lines.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{further_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ADVERTISING_CLAUSE = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization."""
_NO_ENDORSEMENT_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_UNLICENSE = """This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# Opening headings of the long licenses, and the words required for a match.
_HEADINGS = {
    "Apache-2.0": ("Apache License Version 2.0, January 2004", "Apache 2004"),
    "MPL-1.1": (
        "Mozilla Public License Version 1.1 1. Definitions",
        "Mozilla Definitions",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0 1. Definitions",
        "Mozilla 2 Definitions",
    ),
    "CC0-1.0": ("Creative Commons Legal Code CC0 1.0 Universal", "Code CC0"),
}
# Names used in notices for licenses not covered by the families below, and the words required for a match.
_LICENSE_NAMES = [
    ("MIT", "the MIT License", "MIT"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("ISC", "the ISC License", "ISC"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("Apache-2.0", "the Apache License 2.0", "Apache 2"),
    ("Apache-2.0", "the Apache 2.0 License", "Apache 2"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0", "Mozilla 2"),
    ("CC0-1.0", "CC0 1.0 Universal", "CC0"),
]
# GNU licenses: short name, title, version and date.
_GNU_LICENSES = [
    ("GPL", "General Public", "1", "February 1989"),
    ("GPL", "General Public", "2", "June 1991"),
    ("GPL", "General Public", "3", "29 June 2007"),
    ("LGPL", "Library General Public", "2", "June 1991"),
    ("LGPL", "Lesser General Public", "2.1", "February 1999"),
    ("LGPL", "Lesser General Public", "3", "29 June 2007"),
    ("AGPL", "Affero General Public", "3", "19 November 2007"),
    ("GFDL", "Free Documentation", "1.2", "November 2002"),
    ("GFDL", "Free Documentation", "1.3", "3 November 2008"),
]
_GNU_VARIANTS = ("Library", "Lesser", "Affero")
# Creative Commons license elements, their combinations, and the versions with their optional suffixes.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_SPACED_ELEMENTS = {
    "BY": "Attribution",
    "NC": "Non-Commercial",
    "ND": "No Derivative Works",
    "SA": "Share Alike",
}
_CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}
# Prefixes of one-line notices. "under" must follow, which distinguishes a notice from a mere mention of a license.
_NOTICE_PREFIXES = (
    "Licensed",
    "Released",
    "Available",
    "Distributed",
    "This work is licensed",
)
_NOTICE_CONNECTORS = ("under", "under the terms of")


def standard_templates() -> list[Template]:
    """Return templates for the most common licenses in crawled text and source code."""
    templates = [
        Template("MIT", _MIT),
        Template(
            "BSD-2-Clause",
            _BSD.format(further_clause=""),
            excluded="endorse advertising",
        ),
        Template(
            "BSD-3-Clause",
            _BSD.format(further_clause=f"3. {_NO_ENDORSEMENT_CLAUSE}"),
            "endorse",
            "advertising",
        ),
        Template(
            "BSD-4-Clause",
            _BSD.format(
                further_clause=f"3. {_ADVERTISING_CLAUSE} 4. {_NO_ENDORSEMENT_CLAUSE}"
            ),
            "advertising",
        ),
        Template("ISC", _ISC),
        Template("Unlicense", _UNLICENSE),
        Template("Apache-2.0", _APACHE_HEADER, "Apache 2"),
        Template("MPL-2.0", _MOZILLA_HEADER, "Mozilla 2"),
        *(Template(license_id, *heading) for license_id, heading in _HEADINGS.items()),
        *(
            notice
            for name_entry in _LICENSE_NAMES
            for notice in _notice_templates(*name_entry)
        ),
        *_gnu_templates(),
        *_creative_commons_templates(),
    ]
    for license_id in sorted({template.license_id for template in templates}):
        excluded = " ".join(
            element for element in _CC_ELEMENTS if element not in license_id.split("-")
        )
        templates.append(
            Template(
                license_id,
                f"SPDX-License-Identifier: {license_id}",
                f"SPDX {license_id}",
                excluded,
            )
        )
    return [*templates, Template(ALL_RIGHTS_RESERVED, "All rights reserved.")]


def _notice_templates(
    license_id: str, name: str, required: str, excluded: str = ""
) -> Iterator[Template]:
    for prefix, connector in product(_NOTICE_PREFIXES, _NOTICE_CONNECTORS):
        yield Template(
            license_id, f"{prefix} {connector} {name}.", f"under {required}", excluded
        )


def _gnu_templates() -> Iterator[Template]:
    for short_name, title, version, date in _GNU_LICENSES:
        license_id = f"{short_name}-{float(version)}"
        name = f"GNU {title} License"
        required = f"GNU {title} {version}"
        excluded = " ".join(word for word in _GNU_VARIANTS if word not in title)
        if "General" in title:
            # Any of these headers may refer to the software as a library, so don't exclude that word.
            header = _GNU_HEADER.format(name=name, version=version)
            yield Template(
                license_id, header, required, excluded.replace("Library", "")
            )
        yield Template(
            license_id,
            f"{name} Version {version}, {date}",
            f"{required} {date}",
            excluded,
        )
        yield from _notice_templates(
            license_id, f"the {name}, version {version}", required, excluded
        )
        yield from _notice_templates(
            license_id, f"the {name} v{version}", f"GNU {title} v{version}", excluded
        )


def _creative_commons_templates() -> Iterator[Template]:
    for combination, (version, suffix) in product(
        _CC_COMBINATIONS, _CC_VERSIONS.items()
    ):
        license_id, element_codes = f"CC-{combination}-{version}", combination.split(
            "-"
        )
        spellings = {
            element: (_CC_ELEMENTS[element], _CC_SPACED_ELEMENTS[element])
            for element in _CC_ELEMENTS
        }
        excluded = " ".join(
            word
            for code in _CC_ELEMENTS
            if code not in element_codes
            for word in (code, *spellings[code])
        )
        yield from _notice_templates(license_id, license_id, license_id, excluded)
        for element_names in dict.fromkeys(
            product(*(spellings[element] for element in element_codes))
        ):
            long_name = f"{'-'.join(element_names)} {version}"
            yield from _notice_templates(
                license_id,
                f"a Creative Commons {long_name} {suffix} License",
                long_name,
                excluded,
            )
            yield from _notice_templates(
                license_id,
                f"the Creative Commons {long_name} License",
                long_name,
                excluded,
            )
