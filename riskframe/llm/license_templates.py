"""Templates for common licence notices, with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence notice template. ``form`` is ``text``, ``header``, ``statement`` or ``tag``."""

    license: str
    form: str
    wording: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so{condition}. The Software is provided "as is", without warranty of any
kind, express or implied, including but not limited to the warranties of merchantability, fitness
for a particular purpose and noninfringement. In no event shall the authors or copyright holders be
liable for any claim, damages or other liability, whether in an action of contract, tort or
otherwise, arising from, out of or in connection with the Software or the use or other dealings in
the Software."""
_MIT_CONDITION = """, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}. The software is provided "as is" and the author disclaims
all warranties with regard to this software including all implied warranties of merchantability and
fitness. In no event shall the author be liable for any special, direct, indirect, or consequential
damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action
of contract, negligence or other tortious action, arising out of or in connection with the use or
performance of this software."""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. {clause} This
software is provided by the copyright holders and contributors "as is" and any express or implied
warranties, including, but not limited to, the implied warranties of merchantability and fitness for
a particular purpose are disclaimed. In no event shall the copyright holder or contributors be
liable for any direct, indirect, incidental, special, exemplary, or consequential damages
(including, but not limited to, procurement of substitute goods or services; loss of use, data, or
profits; or business interruption) however caused and on any theory of liability, whether in
contract, strict liability, or tort (including negligence or otherwise) arising in any way out of
the use of this software, even if advised of the possibility of such damage."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "as is" basis, without
warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the {name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""

_GNU_ONE_VERSION = """This program is free software; you can redistribute it and/or modify it under
the terms of the {name} version {version} as published by the Free Software Foundation."""

_ECLIPSE = """This program and the accompanying materials are made available under the terms of the
Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSION_SUFFIXES = {"3.0": "Unported", "4.0": "International"}
# Licence names as they appear after "licensed under" or "released under" in a one-line statement.
_LICENSE_NAMES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache 2.0 License"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("EPL-2.0", "the Eclipse Public License, version 2.0"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *(
        (spdx, f"the {name}, version {version}")
        for spdx, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        (f"CC-{code}-{version}", f"CC {code} {version}")
        for code in _CREATIVE_COMMONS
        for version in _CC_VERSION_SUFFIXES
    ),
    *(
        (
            f"CC-{code}-{version}",
            f"a Creative Commons {name} {version} {suffix} License",
        )
        for code, name in _CREATIVE_COMMONS.items()
        for version, suffix in _CC_VERSION_SUFFIXES.items()
    ),
)
_SPDX_IDS = (
    *dict(_LICENSE_NAMES),
    *(f"{spdx}-{suffix}" for spdx in _GNU_LICENSES for suffix in ("only", "or-later")),
    "MIT-0",
    "0BSD",
    "Unlicense",
)

STANDARD_TEMPLATES = (
    LicenseTemplate("MIT", "text", _MIT.format(condition=_MIT_CONDITION)),
    LicenseTemplate("MIT-0", "text", _MIT.format(condition="")),
    LicenseTemplate("ISC", "text", _ISC.format(condition=_ISC_CONDITION)),
    LicenseTemplate("0BSD", "text", _ISC.format(condition="")),
    LicenseTemplate("BSD-2-Clause", "text", _BSD.format(clause="")),
    LicenseTemplate("BSD-3-Clause", "text", _BSD.format(clause=_BSD_THIRD_CLAUSE)),
    LicenseTemplate("Apache-2.0", "header", _APACHE),
    LicenseTemplate("MPL-2.0", "header", _MOZILLA),
    LicenseTemplate("EPL-2.0", "header", _ECLIPSE),
    LicenseTemplate("Unlicense", "header", _UNLICENSE),
    *(
        LicenseTemplate(
            f"{spdx}-{suffix}", "header", header.format(name=name, version=version)
        )
        for spdx, (name, version) in _GNU_LICENSES.items()
        for suffix, header in (("or-later", _GNU), ("only", _GNU_ONE_VERSION))
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "statement", "All rights reserved"
    ),
    *(
        LicenseTemplate(spdx, "statement", f"under {name}")
        for spdx, name in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(spdx, "tag", f"SPDX-License-Identifier: {spdx}")
        for spdx in _SPDX_IDS
    ),
)
