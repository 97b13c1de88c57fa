"""Reference texts, headers and one-line notices for common licences."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence's SPDX identifier, its category, and one variant of its text."""

    license: str
    terms: str
    text: str


PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. The
software is provided "as is", without warranty of any kind, express or implied, including but not
limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.
In no event shall the authors or copyright holders be liable for any claim, damages or other
liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the software or the use or other dealings in the software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. The software is provided "as is" and the author disclaims all warranties with
regard to this software including all implied warranties of merchantability and fitness. In no event
shall the author be liable for any special, direct, indirect, or consequential damages or any
damages whatsoever resulting from loss of use, data or profits, whether in an action of contract,
negligence or other tortious action, arising out of or in connection with the use or performance of
this software."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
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

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "as is" basis, without
warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, {versions}."""
_GNU_VERSIONS = {
    "only": "version {} of the License",
    "or-later": "either version {} of the License, or (at your option) any later version",
}

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.0", "GNU Lesser General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
)

# One-line notices combine each of these prefixes with each licence name below.
_NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")
_NAME_TEMPLATES = (
    LicenseTemplate("MIT", PERMISSIVE, "the MIT License"),
    LicenseTemplate("ISC", PERMISSIVE, "the ISC License"),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, "the BSD 2-Clause License"),
    LicenseTemplate("BSD-3-Clause", PERMISSIVE, "the BSD 3-Clause License"),
    LicenseTemplate("Apache-2.0", PERMISSIVE, "the Apache License, Version 2.0"),
    LicenseTemplate("MPL-2.0", COPYLEFT, "the Mozilla Public License 2.0"),
    LicenseTemplate("CC0-1.0", PERMISSIVE, "CC0 1.0 Universal"),
    *(
        LicenseTemplate(
            f"{license_id}-only", COPYLEFT, f"the {name}, version {version}"
        )
        for license_id, name, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(f"CC-{code}-4.0", terms, name)
        for code, title, terms in _CREATIVE_COMMONS
        for name in (
            f"CC {code} 4.0",
            f"a Creative Commons {title} 4.0 International License",
        )
    ),
)

TEMPLATES = (
    LicenseTemplate("MIT", PERMISSIVE, _MIT),
    LicenseTemplate("ISC", PERMISSIVE, _ISC),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    LicenseTemplate(
        "BSD-3-Clause",
        PERMISSIVE,
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    LicenseTemplate("Apache-2.0", PERMISSIVE, _APACHE_HEADER),
    LicenseTemplate("MPL-2.0", COPYLEFT, _MOZILLA_HEADER),
    LicenseTemplate("Unlicense", PERMISSIVE, _UNLICENSE),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", RESTRICTED, "All rights reserved."
    ),
    *(
        LicenseTemplate(
            f"{license_id}-{scope}",
            COPYLEFT,
            _GNU_HEADER.format(name=name, versions=clause.format(version)),
        )
        for license_id, name, version in _GNU_LICENSES
        for scope, clause in _GNU_VERSIONS.items()
    ),
    *(
        template._replace(text=f"{prefix} {template.text}.")
        for template in _NAME_TEMPLATES
        for prefix in _NOTICE_PREFIXES
    ),
)
