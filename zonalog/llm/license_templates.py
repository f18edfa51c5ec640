"""Templates for common license texts and short license notices, keyed by SPDX identifier."""

from pathlib import Path
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license template. Many differ only by name or version, so a match must contain every phrase in ``telling``."""

    license: str
    category: str
    text: str
    telling: tuple[str, ...] = ()


_NOTICE_FORMATS = (
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the {}",
    "Distributed under the terms of the {}",
)
_CREATIVE_COMMONS_NOTICE_FORMATS = (
    "Licensed under {}",
    "Content is available under {}",
    "This work is licensed under {}",
)

# (identifier, category, names used in notices). Unversioned names map to unversioned identifiers.
_LICENSE_NAMES = (
    ("MIT", "permissive", ("MIT License",)),
    ("ISC", "permissive", ("ISC License",)),
    ("Apache", "permissive", ("Apache License",)),
    ("Apache-2.0", "permissive", ("Apache License, Version 2.0", "Apache 2.0 License")),
    ("BSD", "permissive", ("BSD License",)),
    ("BSD-2-Clause", "permissive", ("BSD 2-Clause License",)),
    ("BSD-3-Clause", "permissive", ("BSD 3-Clause License",)),
    ("MPL", "copyleft", ("Mozilla Public License",)),
    ("MPL-1.1", "copyleft", ("Mozilla Public License, Version 1.1",)),
    ("MPL-2.0", "copyleft", ("Mozilla Public License, Version 2.0",)),
    ("GPL", "copyleft", ("GNU General Public License",)),
    ("GPL-2.0", "copyleft", ("GNU General Public License, version 2",)),
    ("GPL-3.0", "copyleft", ("GNU General Public License, version 3",)),
    ("LGPL", "copyleft", ("GNU Lesser General Public License",)),
    ("LGPL-2.0", "copyleft", ("GNU Library General Public License, version 2",)),
    ("LGPL-2.1", "copyleft", ("GNU Lesser General Public License, version 2.1",)),
    ("LGPL-3.0", "copyleft", ("GNU Lesser General Public License, version 3",)),
    ("AGPL-3.0", "copyleft", ("GNU Affero General Public License, version 3",)),
    ("GFDL-1.3", "copyleft", ("GNU Free Documentation License, version 1.3",)),
)
# Headings of the full license texts: (identifier, category, name, date).
_LICENSE_HEADINGS = (
    ("Apache-2.0", "permissive", "Apache License Version 2.0", "January 2004"),
    ("CC0-1.0", "permissive", "CC0 1.0 Universal", ""),
    ("MPL-1.1", "copyleft", "Mozilla Public License Version 1.1", ""),
    ("MPL-2.0", "copyleft", "Mozilla Public License Version 2.0", ""),
    ("GPL-1.0", "copyleft", "GNU General Public License Version 1", "February 1989"),
    ("GPL-2.0", "copyleft", "GNU General Public License Version 2", "June 1991"),
    ("GPL-3.0", "copyleft", "GNU General Public License Version 3", "29 June 2007"),
    (
        "LGPL-2.0",
        "copyleft",
        "GNU Library General Public License Version 2",
        "June 1991",
    ),
    (
        "LGPL-2.1",
        "copyleft",
        "GNU Lesser General Public License Version 2.1",
        "February 1999",
    ),
    (
        "LGPL-3.0",
        "copyleft",
        "GNU Lesser General Public License Version 3",
        "29 June 2007",
    ),
    (
        "AGPL-3.0",
        "copyleft",
        "GNU Affero General Public License Version 3",
        "19 November 2007",
    ),
    (
        "GFDL-1.2",
        "copyleft",
        "GNU Free Documentation License Version 1.2",
        "November 2002",
    ),
    (
        "GFDL-1.3",
        "copyleft",
        "GNU Free Documentation License Version 1.3",
        "3 November 2008",
    ),
)
# Creative Commons variants as (code, category, full name), followed by the name suffix for each version.
_CREATIVE_COMMONS = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "restricted", "Attribution-NoDerivatives"),
    ("BY-NC", "restricted", "Attribution-NonCommercial"),
    ("BY-NC-SA", "restricted", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "restricted", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_VERSIONS = {
    "": "",
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS
IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_TEXT_TEMPLATES = (
    LicenseTemplate("MIT", "permissive", _MIT),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD.format("")),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        _BSD.format(_BSD_THIRD_CLAUSE),
        ("endorse or promote",),
    ),
    LicenseTemplate(
        "Apache-2.0", "permissive", _APACHE, ("Apache License, Version 2.0",)
    ),
    LicenseTemplate("MPL-2.0", "copyleft", _MPL, ("v. 2.0",)),
    *(
        LicenseTemplate(
            license_id,
            "copyleft",
            _GNU.format(name=name, version=version),
            (f"GNU {name}", f"version {version}"),
        )
        for license_id, name, version in (
            ("GPL-2.0", "General Public License", "2"),
            ("GPL-3.0", "General Public License", "3"),
            ("LGPL-2.0", "Library General Public License", "2"),
            ("LGPL-2.1", "Lesser General Public License", "2.1"),
            ("LGPL-3.0", "Lesser General Public License", "3"),
            ("AGPL-3.0", "Affero General Public License", "3"),
        )
    ),
    LicenseTemplate(
        "Unlicense",
        "permissive",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(
        "CC0-1.0",
        "permissive",
        "This work is marked with CC0 1.0 Universal.",
        ("CC0 1.0",),
    ),
    LicenseTemplate(
        "Public-Domain",
        "permissive",
        "This work is dedicated to the public domain.",
        ("public domain",),
    ),
    *(
        LicenseTemplate("All-Rights-Reserved", "restricted", text, (text,))
        for text in (
            "All rights reserved.",
            "Todos los derechos reservados.",
            "Tous droits réservés.",
            "Alle Rechte vorbehalten.",
        )
    ),
)


def standard_templates() -> list[LicenseTemplate]:
    notices = [
        LicenseTemplate(
            license_id, category, notice_format.format(name), (name, "under the")
        )
        for license_id, category, names in _LICENSE_NAMES
        for name in names
        for notice_format in _NOTICE_FORMATS
    ]
    headings = [
        LicenseTemplate(license_id, category, f"{name} {date}", (name,))
        for license_id, category, name, date in _LICENSE_HEADINGS
    ]
    cc_notices = [
        LicenseTemplate(
            f"CC-{code}-{version}".rstrip("-"),
            category,
            notice_format.format(name_format.format(name)),
            (name,),
        )
        for code, category, full_name in _CREATIVE_COMMONS
        for version, suffix in _CREATIVE_COMMONS_VERSIONS.items()
        for name, name_format in (
            (f"CC {code} {version}", "{}"),
            (f"Creative Commons {full_name} {version}", f"a {{}} {suffix} License"),
        )
        for notice_format in _CREATIVE_COMMONS_NOTICE_FORMATS
    ]
    templates = [*_TEXT_TEMPLATES, *notices, *headings, *cc_notices]
    spdx_tags = [
        LicenseTemplate(
            license_id, category, f"SPDX-License-Identifier: {license_id}{suffix}"
        )
        for license_id, category in sorted({template[:2] for template in templates})
        for suffix in (
            ("", "-only", "-or-later")
            if "GPL-" in license_id or "GFDL-" in license_id
            else ("",)
        )
    ]
    return templates + spdx_tags


def templates_from_folder(
    folder: str, category: str = "unknown"
) -> list[LicenseTemplate]:
    """Load full license texts from a local folder, using each file name (without ``.txt``) as the license identifier."""
    files = (file for file in sorted(Path(folder).iterdir()) if file.is_file())
    return [
        LicenseTemplate(
            file.name.removesuffix(".txt"), category, file.read_text(errors="replace")
        )
        for file in files
    ]
