"""Templates for the standard texts and notices of common public licenses, identified by SPDX ID.

See :mod:`license_wording` for the markup. Long licenses are stored verbatim in ``full_licenses``. The text of a GNU
license does not say whether later versions apply, so its ID has no "-only" or "-or-later" suffix. An unversioned notice
is identified by its license family, such as "GPL".
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib import resources

from shelfpulse.llm.license_wording import Template

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
PROPRIETARY = "LicenseRef-Proprietary"
# Placeholder that resolves to the licenses in the SPDX expression following the tag.
SPDX_TAG = "SPDX-License-Identifier"
# Sentinel for text that resembles a notice but does not apply to the document.
NO_LICENSE = ""

# Phrases that introduce a license name. "License" must be a field name, and "or" and "and" must follow another notice.
_UNDER_PREFIX = """<<under|subject to|governed by|covered by|License <<|OSI Approved>>|or|and>> <<|either|either of|both>>
<<|the <<terms|terms and conditions|conditions>> of>> <<|either>>"""
# Ambiguous names, such as "MIT", require a more explicit prefix.
_LICENSED_UNDER_PREFIX = "<<licensed under|License|or|and>> <<|the>>"

# Name patterns and versions of the GNU licenses.
_GNU_LICENSES = {
    "GPL": ("<<GNU|>> General Public License", ("1.0", "2.0", "3.0")),
    "LGPL": (
        "<<GNU|>> <<Lesser|Library>> General Public License",
        ("2.0", "2.1", "3.0"),
    ),
    "AGPL": ("<<GNU|>> Affero General Public License", ("3.0",)),
    "GFDL": ("GNU <<Free Documentation License|FDL>>", ("1.1", "1.2", "1.3")),
}

# Creative Commons terms by abbreviation, the licenses that combine them, and the versions common to all of those.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "<<NonCommercial|Non-Commercial>>",
    "SA": "<<ShareAlike|Share Alike>>",
    "ND": "<<NoDerivatives|NoDerivs|No Derivatives|No Derivative Works>>",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Name patterns for other licenses, as they appear in notices.
_LICENSE_NAMES = {
    "MIT": "<<MIT|MIT Expat|MIT X11|Expat>> License",
    "MIT-0": "<<MIT No Attribution|MIT-0>> License",
    "ISC": "ISC License",
    "0BSD": "<<<<Zero-Clause BSD|BSD Zero Clause|0BSD>> License|0BSD>>",
    "BSD-2-Clause": "<<BSD 2-Clause <<|Simplified>>|2-Clause BSD|two-clause BSD|Simplified BSD>> License",
    "BSD-3-Clause": "<<BSD 3-Clause <<|New or Revised>>|<<3-Clause|three-clause|New|Modified|Revised>> BSD>> License",
    "BSD-4-Clause": "<<BSD 4-Clause|4-Clause BSD|Original BSD>> License",
    "Apache-2.0": "Apache <<<<|Software>> License, <<Version|v|>> 2.0|<<|v>> 2.0 License>>",
    "MPL-1.1": "<<Mozilla Public License,|MPL>> <<version|v|>> 1.1",
    "MPL-2.0": "<<Mozilla Public License,|MPL>> <<version|v|>> 2.0",
    "EPL-1.0": "<<Eclipse Public License,|EPL>> <<version|v|>> 1.0",
    "EPL-2.0": "<<Eclipse Public License,|EPL>> <<version|v|>> 2.0",
    "EUPL-1.2": "<<European Union Public Licence|EUPL>>, <<Version|v|>> 1.2",
    "BUSL-1.1": "<<Business Source License|BUSL>> <<|version|v>> 1.1",
    "SSPL-1.0": "<<Server Side Public License|SSPL <<|v>> 1.0>>",
    "BSL-1.0": "<<Boost Software License,|BSL>> <<Version|v|>> 1.0",
    "Zlib": "zlib <<|libpng>> License",
    "CC0-1.0": "<<|Creative Commons>> CC0 <<1.0|>>",
    "Unlicense": "Unlicense",
}
_LICENSE_FAMILIES = {
    "Apache": "Apache <<|Software>> License",
    "BSD": "BSD <<|style>> License",
    "MPL": "Mozilla Public License",
}
_BARE_NAMES = (
    "MIT",
    "ISC",
    "Apache-2.0",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "BSD-4-Clause",
)

# The full texts of short licenses.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, <<sublicense|sub-license>>, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so"""

_MIT_CONDITION = """, subject to the following conditions:
The above copyright notice and this permission notice <<|(including the next paragraph)>> shall be included in all
copies or substantial portions of the Software"""

_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND <<NONINFRINGEMENT|NON-INFRINGEMENT>>.
IN NO EVENT SHALL <<*THE AUTHORS OR COPYRIGHT HOLDERS>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, <<and/or|and>> distribute this software <<|and its documentation>> for
any purpose with or without fee is hereby granted"""

_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND <<*THE AUTHOR>> <<DISCLAIMS|DISCLAIM>> ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<*THE
AUTHOR>> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR
IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
<<1.|a|>> Redistributions of source code must retain the <<above|>> copyright notice, this list of conditions and the
following disclaimer.
<<2.|b|>> Redistributions in binary form must reproduce the <<above|>> copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_ADVERTISING = """<<3.|c|>> All advertising materials mentioning features or use of this software must display the
following <<acknowledgement|acknowledgment>>: This product includes software developed <<by|for|at>> <<*the authors>>.
"""

_BSD_ENDORSEMENT = """<<3.|4.|c|d|>> <<Neither <<*the name of the copyright holder nor the names of its contributors>>
may|The <<name|names>> <<*of the author>> may not>> be used to endorse or promote products derived from this software
without specific prior written permission.
"""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED <<*BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS>> "AS IS" AND ANY
<<EXPRESS|EXPRESSED>> OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<*THE COPYRIGHT HOLDER OR CONTRIBUTORS>> BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED
AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH <<DAMAGE|DAMAGES>>."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will <<*the authors>>
be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:
<<1.|>> The origin of this software must not be misrepresented; you must not claim that you wrote the original software.
If you use this software in a product, an <<acknowledgment|acknowledgement>> in the product documentation would be
appreciated but is not required.
<<2.|>> Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
<<3.|>> This notice may not be removed or altered from any source distribution."""

_BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute,
and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the
Software is furnished to do so, all subject to the following:
The copyright notices in the Software and this entire statement, including the above license grant, this restriction and
the following disclaimer, must be included in all copies of the Software, in whole or in part, and all derivative works
of the Software, unless such copies or derivative works are solely in the form of machine-executable object code
generated by a source language processor.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE, TITLE AND NON-INFRINGEMENT. IN NO EVENT SHALL THE
COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY DAMAGES OR OTHER LIABILITY, WHETHER IN CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_CC0_WAIVER = """To the extent possible under law, <<*the author>> <<has|have>> <<waived|dedicated>> all copyright and
related <<or|and>> <<neighboring|neighbouring>> rights to <<this work to the public domain worldwide|>>"""

# Footer of every Creative Commons 4.0 license. It applies to the license text itself, not to the document.
_CC_FOOTER = """Creative Commons may elect to apply one of its public licenses to material it publishes and in those
instances will be considered the "Licensor." The text of the Creative Commons public licenses is dedicated to the public
domain under the CC0 Public Domain Dedication."""

_UNLICENSE = """This is free and unencumbered software released into the public domain.
<<Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form
or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.|>>"""

# Variable parts of the long licenses: the publisher's address, sample notice placeholders, and the optional appendix.
_PLACEHOLDERS = re.compile(
    r"(?s)51 Franklin.*?USA|<https://fsf.org/>|(?:19yy|<(?!http)[^<>]*>|\[yyyy\] \[.*?\])"
)
_APPENDIX = re.compile(r"(?s)(END OF TERMS AND CONDITIONS|(?=ADDENDUM:))(.+)")


def _build_gnu_templates() -> Iterator[Template]:
    publisher = "<<|as published by the Free Software Foundation <<|Inc>>>>"
    for family, (name, versions) in _GNU_LICENSES.items():
        aliases = (
            f"<<{name} <<|{family}|the {family}>>|<<|GNU>> {family} <<|License>>>>"
        )
        yield Template(family, f"{_UNDER_PREFIX} <<the|a|>> {aliases}", vague=True)
        for version in versions:
            name_first = f"<<{aliases} {publisher}, <<|either>> <<version|v|ver|>>|<<|GNU>> {family}v>> {version}"
            versioned_name = (
                f"<<<<the|a|>> {name_first}|version {version} of the {aliases}>>"
            )
            yield Template(
                f"{family}-{version}-only",
                f"{_UNDER_PREFIX} {versioned_name} <<of the License|>>",
            )


def _build_creative_commons_templates() -> Iterator[Template]:
    for code in _CC_LICENSES:
        terms = "-".join(map(_CC_TERMS.get, code.split("-")))
        prefixed = f"{_UNDER_PREFIX} <<a|the|>> <<Creative Commons {terms}|<<CC|Creative Commons <<|CC>>>> {code}>>"
        # Captions and links use the code without a prefix, but a bare "cc by" is too ambiguous to match.
        bare = f"CC {code}|creativecommons.org/licenses/{code}"
        unversioned = prefixed if code == "BY" else f"<<{prefixed}|{bare}>>"
        yield Template(f"CC-{code}", f"{unversioned} <<License|>>", vague=True)
        for version in _CC_VERSIONS:
            yield Template(
                f"CC-{code}-{version}",
                f"<<{prefixed}|{bare}>> <<|License>> <<|version|v>> {version}",
            )
        # Phrases that identify the full license texts.
        yield Template(
            f"CC-{code}-4.0",
            f"conditions of this Creative Commons {terms} 4.0 International",
        )
        yield Template(f"CC-{code}-3.0", f"Creative Commons Legal Code {terms} 3.0")


def _load_full_license_templates() -> Iterator[Template]:
    for file in sorted(
        resources.files(__package__).joinpath("full_licenses").iterdir(), key=str
    ):
        wording = _PLACEHOLDERS.sub(
            lambda match: f"<<*{match[0].strip('<>')}>>", file.read_text("utf-8")
        )
        yield Template(
            file.name.removesuffix(".txt"), _APPENDIX.sub(r"<<\1 <<\2|>>|>>", wording)
        )


TEMPLATES = (
    Template(SPDX_TAG, f"<<{SPDX_TAG}|License-Expression>>"),
    Template(PROPRIETARY, "License: <<Proprietary|Other/Proprietary|UNLICENSED>>"),
    *(
        Template(spdx, f"{_UNDER_PREFIX} <<the|a|an|>> {name}")
        for spdx, name in _LICENSE_NAMES.items()
    ),
    *(
        Template(family, f"{_UNDER_PREFIX} <<the|a|an|>> {name}", vague=True)
        for family, name in _LICENSE_FAMILIES.items()
    ),
    *(
        Template(
            spdx, f"<<{_LICENSED_UNDER_PREFIX} {spdx}|{spdx} licensed>>", vague=True
        )
        for spdx in _BARE_NAMES
    ),
    *_build_gnu_templates(),
    *_build_creative_commons_templates(),
    Template(ALL_RIGHTS_RESERVED, "All rights reserved."),
    Template("MIT", f"{_MIT_GRANT}{_MIT_CONDITION}.\n{_NO_WARRANTY}"),
    Template("MIT-0", f"{_MIT_GRANT}.\n{_NO_WARRANTY}"),
    Template("ISC", f"{_ISC_GRANT}{_ISC_CONDITION}.\n{_ISC_DISCLAIMER}"),
    Template("0BSD", f"{_ISC_GRANT}.\n{_ISC_DISCLAIMER}"),
    Template("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template("BSD-3-Clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    Template(
        "BSD-4-Clause",
        _BSD_CONDITIONS + _BSD_ADVERTISING + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    Template("Zlib", _ZLIB),
    Template("BSL-1.0", _BOOST),
    Template("Unlicense", _UNLICENSE),
    Template("CC0-1.0", _CC0_WAIVER),
    Template(NO_LICENSE, _CC_FOOTER),
    *_load_full_license_templates(),
)
