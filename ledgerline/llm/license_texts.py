"""Known licence texts and notices, by SPDX identifier, without their
copyright lines. Long licences are files of this package."""

from __future__ import annotations

import re
from importlib import resources

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC_REST = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_HEAD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.
"""

_BSD_NAME = """
3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without
specific prior written permission.
"""

_BSD_REST = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_FREE = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind}General Public License as published by the Free Software
Foundation, {version}.

This {work} is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
PARTICULAR PURPOSE. See the GNU {kind}General Public License for more details."""

_FREE_COPIES = [
    "",
    "You should have received a copy of the GNU {kind}General Public License along with this {work}. If not, see <{link}>.",
    "You should have received a copy of the GNU {kind}General Public License along with this {work}; if not, write to the Free Software Foundation, Inc., {place}",
]
_LINKS = ["https://www.gnu.org/licenses/", "http://www.gnu.org/licenses/"]
_PLACES = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "675 Mass Ave, Cambridge, MA 02139, USA.",
]

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the
License at

{link}

Unless required by applicable law or agreed to in writing, software distributed
under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one
at {link}."""

_OFL_HEAD = """This Font Software is licensed under the SIL Open Font License, Version 1.1.
This license is copied below, and is also available with a FAQ at: {link}
"""

#: Names that one-line notices use.
_NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License", "0BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache 2.0", "Apache-2.0"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "Artistic-1.0-Perl": [],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "CC0 1.0 Universal License", "Creative Commons Zero v1.0 Universal License"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1", "OFL 1.1"],
    "Unicode-3.0": ["Unicode License v3"],
    "Unlicense": ["Unlicense"],
}
for _code, _name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    _full = f"Creative Commons {_name} 4.0 International"
    _NAMES[f"CC-{_code}-4.0"] = [f"CC {_code} 4.0", f"CC {_code} 4.0 License", _full, f"{_full} License", f"{_full} Public License", f"{_full} (CC {_code} 4.0)"]
for _code, _name, _versions in [("GPL", "GNU General Public License", ["1.0", "2.0", "3.0"]), ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]), ("LGPL", "GNU Library General Public License", ["2.0"]), ("AGPL", "GNU Affero General Public License", ["3.0"]), ("GFDL", "GNU Free Documentation License", ["1.2", "1.3"])]:
    for _version in _versions:
        _numbers = {_version, _version.removesuffix(".0")}
        _plain = [f"{name}{link}{number}" for name in (_name, _code, f"GNU {_code}") for link in (", version ", " v", " ") for number in sorted(_numbers)]
        _NAMES[f"{_code}-{_version}-only"] = [*_plain, *(f"{name} only" for name in _plain)]
        _NAMES[f"{_code}-{_version}-or-later"] = [f"{name}{later}" for name in _plain for later in (" or later", " or any later version", " or (at your option) any later version")]

def _notices(name: str) -> list[str]:
    """One-line notices and file headers of a licence."""
    found = [f"SPDX-License-Identifier: {name}", *(f"Licensed under the {known}" for known in _NAMES.get(name, []))]
    family, _, rest = name.partition("-")
    version, _, reach = rest.partition("-")
    if reach == "only" and family != "GFDL":  # the short form of older files
        found.append(f"SPDX-License-Identifier: {family}-{version}")
    if family in ("GPL", "LGPL", "AGPL"):
        kind = {"GPL": "", "LGPL": "Library " if version == "2.0" else "Lesser ", "AGPL": "Affero "}[family]
        for number in {version, version.removesuffix(".0")}:
            versions = [f"either version {number} of the License, or (at your option) any later version"] if reach == "or-later" else [f"version {number} of the License", f"version {number}"]
            for wording in versions:
                for work in ("program", "library", "file", "software"):
                    for copies in _FREE_COPIES:
                        for at in _LINKS if "{link}" in copies else _PLACES if "{place}" in copies else [""]:
                            found.append((_FREE + "\n\n" + copies).format(work=work, kind=kind, version=wording, link=at, place=at))
    return found


def _forms(text: str) -> list[str]:
    """A licence in full, without its closing advice on how to apply it, and
    without the line that ends its terms."""
    ends = [re.search(r"(?im)^\s*(appendix: *)?how to apply .*$|^exhibit a - ?.*$", text), re.search(r"(?m)^\s*END OF TERMS AND CONDITIONS", text)]
    return [text, *(text[: end.start()] for end in ends if end)]


def _packaged() -> dict[str, list[str]]:
    folder = resources.files("ledgerline.llm") / "data" / "licenses"
    return {file.name.removesuffix(".txt"): _forms(file.read_text(encoding="utf-8")) for file in folder.iterdir()}


def _titled(text: str, *titles: str) -> list[str]:
    return [text, *(f"{title}\n\n{text}" for title in titles)]


LICENSES = {
    "MIT": _titled(_MIT_GRANT, "MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": _titled(
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.\n\n" + _ISC_REST,
        "ISC License",
        "The ISC License",
    ),
    "0BSD": _titled("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n\n" + _ISC_REST, "Zero-Clause BSD", "BSD Zero Clause License"),
    "BSD-2-Clause": _titled(_BSD_HEAD + _BSD_REST, "BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": _titled(_BSD_HEAD + _BSD_NAME + _BSD_REST, "BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'),
    **_packaged(),
}
LICENSES["Apache-2.0"] += [_APACHE_NOTICE.format(link=f"{web}://www.apache.org/licenses/LICENSE-2.0") for web in ("http", "https")]
LICENSES["MPL-2.0"] += [_MPL_NOTICE.format(link=f"{web}://mozilla.org/MPL/2.0/") for web in ("http", "https")]
LICENSES["OFL-1.1"] += [_OFL_HEAD.format(link=link) + LICENSES["OFL-1.1"][0] for link in ("http://scripts.sil.org/OFL", "https://scripts.sil.org/OFL", "https://openfontlicense.org")]
LICENSES = {name: [*LICENSES.get(name, []), *_notices(name)] for name in sorted({*LICENSES, *_NAMES})}
