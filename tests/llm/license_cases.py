"""Realistic synthetic notices, none an exact template, mapped to the licenses they declare or modify."""

from __future__ import annotations

from shelfpulse.llm.license_texts import TEMPLATES

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def full_text(name: str) -> str:
    return max(
        (template.text for template in TEMPLATES if template.license == name), key=len
    )


MIT = full_text("MIT")
APACHE = full_text("Apache-2.0")
BSD = (
    full_text("BSD-3-Clause")
    .replace("the copyright holder", "Acme, Inc.")
    .replace("COPYRIGHT HOLDER", "REGENT")
)
ADVERTISING_CLAUSE = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the University of Examples and its contributors. 4."""
GPL_2_ONLY = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License version 2 as
 * published by the Free Software Foundation."""
LGPL_OR_LATER = """# This library is free software; you can redistribute it and/or modify it under the terms of the GNU
# Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or
# (at your option) any later version. This library is distributed in the hope that it will be useful, but WITHOUT ANY"""
APACHE_HEADER = """// Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
// in compliance with the License. You may obtain a copy of the License at
// https://www.apache.org/licenses/LICENSE-2.0"""

DECLARED_LICENSE_CASES = {
    "// SPDX-License-Identifier: MIT AND GPL-3.0-only": ["GPL-3.0-only", "MIT"],
    "# SPDX-License-Identifier: MIT OR Apache-2.0\nor else": ["Apache-2.0", "MIT"],
    "<!--SPDX-License-Identifier: MIT-0-->": ["MIT-0"],
    "SPDX-License-Identifier: BSD-3-Clause-No-Nuclear-License": [
        "BSD-3-Clause-No-Nuclear-License"
    ],
    "/* SPDX-License-Identifier: GPL-2.0 */": ["GPL-2.0-only"],
    "SPDX-License-Identifier: gpl-2.0+": ["GPL-2.0-or-later"],
    "SPDX-License-Identifier: ((GPL-2.0 WITH Linux-syscall-note) OR LicenseRef-Own)": [
        "GPL-2.0-only WITH Linux-syscall-note",
        "LicenseRef-Own",
    ],
    "under the GNU General Public License, version 3 or (at your option) any later version": [
        "GPL-3.0-or-later"
    ],
    "Distributed under GPLv3+.": ["GPL-3.0-or-later"],
    "Licensed under GPL-2.0-only": ["GPL-2.0-only"],
    "Available under the terms of version 2 of the GNU General Public Licence.": [
        "GPL-2.0-only"
    ],
    "Released under the GPL.": ["GPL"],
    GPL_2_ONLY: ["GPL-2.0-only"],
    LGPL_OR_LATER: ["LGPL-2.1-or-later"],
    APACHE_HEADER: ["Apache-2.0"],
    "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": [
        "MPL-2.0"
    ],
    "Copy it under the terms of the GNU Free Documentation License, Version 1.3 or any later version": [
        "GFDL-1.3-or-later"
    ],
    "You may use it under the terms of the MIT License.": ["MIT"],
    "You may not use this file except under the terms of the MIT License.": ["MIT"],
    "Files not otherwise marked are licensed under the MIT License, except where otherwise noted.": [
        "MIT"
    ],
    "Free for commercial and non-commercial use under the MIT license.": ["MIT"],
    "Like it or not\nReleased under the MIT License": ["MIT"],
    '{"name": "left-shelf", "license": "ISC"}': ["ISC"],
    '{"license": "Apache-2.0 AND BUSL-1.1"}': ["Apache-2.0", "BUSL-1.1"],
    '{"license": "(MIT AND LicenseRef-Own)", "private": true}': [
        "LicenseRef-Own",
        "MIT",
    ],
    '{"license": "MIT AND Elastic-2.0 AND SSPL-1.0"}': [
        "Elastic-2.0",
        "MIT",
        "SSPL-1.0",
    ],
    '{"license": ["MIT", "AGPL-3.0-or-later"]}': ["AGPL-3.0-or-later", "MIT"],
    '{"license": "EPL-2.0"}': ["EPL-2.0"],
    '{"license": "UNLICENSED"}': ["LicenseRef-Proprietary"],
    'license = "MIT/Apache-2.0"': ["Apache-2.0", "MIT"],
    "License: GPL-2.0-only, 0BSD, LGPL-3.0 or later": [
        "0BSD",
        "GPL-2.0-only",
        "LGPL-3.0-or-later",
    ],
    "License: MIT or GPL version 2": ["GPL-2.0-only", "MIT"],
    "License-Expression: MIT AND (GPL-2.0+ OR PSF-2.0)": [
        "GPL-2.0-or-later",
        "MIT",
        "PSF-2.0",
    ],
    "License :: OSI Approved :: GNU General Public License v3 or later (GPLv3+)": [
        "GPL-3.0-or-later"
    ],
    "/** @license MIT */": ["MIT"],
    "Released under the MIT License, GPL compatible, and Python-3.12.": ["MIT"],
    "RELEASED UNDER THE MIT LICENSE AND FREE.": ["MIT"],
    "Dual-licensed under the MIT License or the Apache License 2.0, at your option.": [
        "Apache-2.0",
        "MIT",
    ],
    "Licensed under the MIT No Attribution License.": ["MIT-0"],
    "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": [
        "BSD"
    ],
    "Licensed under CC BY NC": ["CC-BY-NC"],
    "Map (CC BY-SA 4.0), see https://creativecommons.org/licenses/by-nd/3.0/": [
        "CC-BY-ND-3.0",
        "CC-BY-SA-4.0",
    ],
    "This project is MIT licensed.": ["MIT"],
    "Photo by Ann, under CC BY-NC-SA 2.5, so for non-commercial use only.": [
        "CC-BY-NC-SA-2.5"
    ],
    "Code is under the MIT License. Art is under a Creative Commons Attribution-NonCommercial 4.0 License.": [
        "CC-BY-NC-4.0",
        "MIT",
    ],
    MIT.replace("THE AUTHORS OR COPYRIGHT HOLDERS", "ACME, INC. OR ITS SUPPLIERS"): [
        "MIT"
    ],
    f"Copyright (c) 1999 Acme. All rights reserved.\n{BSD}": [
        "BSD-3-Clause",
        ALL_RIGHTS_RESERVED,
    ],
    BSD.replace("1.", "*").replace("2.", "*").replace("3.", "*"): ["BSD-3-Clause"],
    BSD.replace("3.", ADVERTISING_CLAUSE): ["BSD-4-Clause"],
    APACHE.replace("[yyyy] [name of copyright owner]", "2019-2024 The Shelf Authors"): [
        "Apache-2.0"
    ],
    APACHE.partition("END OF TERMS")[0]: ["Apache-2.0"],
    full_text("LGPL-2.0").replace(
        "51 Franklin Street, Fifth Floor", "59 Temple Place, Suite 330"
    ): ["LGPL-2.0"],
    "\n".join(map(full_text, ["LGPL-3.0", "GPL-3.0", "CC0-1.0", "GFDL-1.3"])): [
        "CC0-1.0",
        "GFDL-1.3",
        "GPL-3.0",
        "LGPL-3.0",
    ],
}

MODIFIED_LICENSE_CASES = {
    MIT.replace("without restriction", "for academic use").replace(
        ", and/or sell", ""
    ): ["MIT"],
    MIT.replace(
        "THE SOFTWARE IS",
        "The Software shall be used for Good, not Evil. THE SOFTWARE IS",
    ): ["MIT"],
    "SPDX-License-Identifier: MIT\n"
    + MIT.replace("any person", "any student"): ["MIT"],
    f"{MIT}\n\nCommercial use is strictly prohibited.": ["MIT"],
    f"For research purposes only.\n\n{MIT}": ["MIT"],
    BSD.replace("PROVIDED BY", "PROVIDED FOR NON-COMMERCIAL USE BY"): ["BSD-3-Clause"],
    APACHE.replace(
        "4. Redistribution.",
        "4. Redistribution. Hosting the Work for others needs a fee.",
    ): ["Apache-2.0"],
    "Licensed under the Apache License 2.0 with the Commons Clause.": ["Apache-2.0"],
    "Released under the MIT License for non-commercial purposes.": ["MIT"],
    "Released under the MIT License, but you may not train models on it.": ["MIT"],
    "Licensed under the MIT License for students only.": ["MIT"],
    f"{MIT}\nThe Software may not be used by any government agency.": ["MIT"],
    "Licensed under BSD 3-Clause Clear License": ["BSD-3-Clause"],
    "Licensed under the GNU General Public License, version 4.": ["GPL"],
}

NO_LICENSE_CASES = [
    "This file is not licensed under the MIT License",
    "It isn't available under the GPL v3 or the MIT License.",
    "This is not under the MIT License, Apache-2.0 or Zlib.",
    "Run pip install license-expression first, since the license proprietary tools use is unclear.",
    "None of the artwork is covered by the MIT License.",
    "Formerly distributed under the Apache License, Version 2.0.",
    "We compared the MIT License and the Apache License 2.0 in class.",
    "She studied software under MIT professors, and her site runs under Apache 2.0.",
    "Add an SPDX-License-Identifier\nline to each file.",
]
