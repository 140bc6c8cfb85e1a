"""Published license texts and notices used as detection templates, labelled by SPDX identifier.

Braces mark required phrases, which distinguish a license from similar ones and must match word for
word. Matching ignores case and punctuation.
"""

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license's text or notice."""

    license: str
    text: str


# The names used for each license in one-line notices.
_LICENSE_NAMES = {
    "MIT": ["the {MIT License}"],
    "ISC": ["the {ISC License}"],
    "BSD-2-Clause": ["the {BSD 2-Clause} License"],
    "BSD-3-Clause": ["the {BSD 3-Clause} License"],
    "Apache-2.0": ["the {Apache} License, Version {2.0}"],
    "MPL-2.0": ["the {Mozilla Public License}, version {2.0}"],
    "GPL-2.0": ["the {GNU General Public License}, version {2}"],
    "GPL-3.0": ["the {GNU General Public License}, version {3}"],
    "LGPL-2.1": ["the {GNU Lesser General Public License}, version {2.1}"],
    "LGPL-3.0": ["the {GNU Lesser General Public License}, version {3}"],
    "AGPL-3.0": ["the {GNU Affero General Public License}, version {3}"],
    "CC0-1.0": ["{CC0} 1.0"],
    "CC-BY-4.0": ["{CC BY 4.0}", "a Creative Commons {Attribution 4.0}"],
    "CC-BY-SA-4.0": [
        "{CC BY-SA 4.0}",
        "a Creative Commons {Attribution-ShareAlike 4.0}",
    ],
    "CC-BY-ND-4.0": [
        "{CC BY-ND 4.0}",
        "a Creative Commons {Attribution-NoDerivatives 4.0}",
    ],
    "CC-BY-NC-4.0": [
        "{CC BY-NC 4.0}",
        "a Creative Commons {Attribution-NonCommercial 4.0}",
    ],
    "CC-BY-NC-SA-4.0": [
        "{CC BY-NC-SA 4.0}",
        "a Creative Commons {Attribution-NonCommercial-ShareAlike 4.0}",
    ],
    "CC-BY-NC-ND-4.0": [
        "{CC BY-NC-ND 4.0}",
        "a Creative Commons {Attribution-NonCommercial-NoDerivatives 4.0}",
    ],
}

_MIT = """{Permission is hereby granted, free of charge}, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software {without
restriction}, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, {and/or sell} copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice {shall be included} in all copies or substantial portions of the Software.
The Software is provided "as is", without warranty of any kind, express or implied, including but
not limited to the warranties of merchantability, fitness for a particular purpose and
noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages
or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the Software or the use or other dealings in the Software."""

_ISC = """{Permission to use, copy, modify}, and/or distribute this software {for any purpose with
or without fee} is hereby granted, {provided that the above copyright notice} and this permission
notice appear in all copies. The software is provided "as is" and the author disclaims all
warranties with regard to this software including all implied warranties of merchantability and
fitness. In no event shall the author be liable for any special, direct, indirect, or consequential
damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action
of contract, negligence or other tortious action, arising out of or in connection with the use or
performance of this software."""

_BSD_CONDITIONS = """{Redistribution and use in source and binary forms}, with or without
modification, are permitted provided that the following conditions are met: {Redistributions of
source code must retain} the above copyright notice, this list of conditions and the following
disclaimer. {Redistributions in binary form must reproduce} the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to {endorse or promote} products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""

_APACHE = """Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "as is" basis, without
warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA = """This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is {free and unencumbered software released into the public domain}. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""


def _gnu_header(name: str, version: str) -> str:
    return f"""is free software: you can redistribute it and/or modify it under the terms of the
    {{GNU {name} Public License}} as published by the Free Software Foundation, either
    {{version {version}}} of the License, or (at your option) any later version."""


TEMPLATES = (
    Template("MIT", _MIT),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    Template("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    Template("Apache-2.0", _APACHE),
    Template("MPL-2.0", _MOZILLA),
    Template("GPL-2.0", _gnu_header("General", "2")),
    Template("GPL-3.0", _gnu_header("General", "3")),
    Template("LGPL-2.1", _gnu_header("Lesser General", "2.1")),
    Template("LGPL-3.0", _gnu_header("Lesser General", "3")),
    Template("AGPL-3.0", _gnu_header("Affero General", "3")),
    Template("Unlicense", _UNLICENSE),
    Template("LicenseRef-All-Rights-Reserved", "{All rights reserved}"),
    *(
        Template(spdx_id, f"Licensed {{under}} {name}")
        for spdx_id in _LICENSE_NAMES
        for name in _LICENSE_NAMES[spdx_id]
    ),
    *(
        Template(spdx_id, f"SPDX-License-{{Identifier: {spdx_id}}}")
        for spdx_id in _LICENSE_NAMES
    ),
)
