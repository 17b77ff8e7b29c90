"""Licence notices and texts as they commonly stand in files and on pages."""

from __future__ import annotations

import re
from itertools import product
from pathlib import Path

NOTICES = {
    "All rights reserved": "All rights reserved.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
    ),
    "MIT notice": "Released under the MIT License.",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so"
    ),
    "ISC permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD header": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "CC-BY-4.0 notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0 header": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."
    ),
    "Public domain notice": "This work is in the public domain.",
    "Unlicense header": "This is free and unencumbered software released into the public domain.",
}

_GNU = {  # short name: (long name, what the header calls the work, versions)
    "GPL": ("GNU General Public License", "program", ("1", "2", "3")),
    "LGPL": ("GNU Lesser General Public License", "library", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", "program", ("3",)),
    "GFDL": ("GNU Free Documentation License", "document", ("1.1", "1.2", "1.3")),
}
for _short, (_long, _work, _versions) in _GNU.items():
    for _v in _versions if _short != "GFDL" else ():
        NOTICES[f"{_short}-{_v if '.' in _v else _v + '.0'} header"] = (
            f"This {_work} is free software: you can redistribute it and/or modify it under the terms of the {_long} as published "
            f"by the Free Software Foundation, either version {_v} of the License, or (at your option) any later version."
        )
NOTICES["LGPL-2.0 header"] = NOTICES["LGPL-2.1 header"].replace("Lesser", "Library").replace("2.1", "2")

# Licences by the names that follow these words.
_LEADS = ("Licensed under the", "Under the terms of the")
_NAMED = {
    "Apache": ["Apache License", "Apache Software License"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause License", "4-Clause BSD License", "Original BSD License"],
    "MPL": ["Mozilla Public License"],
    "CC0-1.0": ["CC0 License", "CC0 1.0 License", "CC0 1.0 Universal License", "Creative Commons Zero License",
                "Creative Commons CC0 1.0 Universal License"],
    "Unlicense": ["Unlicense License"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License", "Boost Software License, Version 1.0"],
    "OFL-1.1": ["SIL Open Font License", "SIL Open Font License, Version 1.1"],
    "LGPL-2.0": ["GNU Library General Public License", "GNU Library General Public License, version 2", "LGPL version 2",
                 "LGPLv2", "LGPL v2", "LGPL 2.0"],
}
_VERSIONED = {  # short name: (long name, versions)
    "Apache": ("Apache License", ("1.0", "1.1", "2.0")),
    "MPL": ("Mozilla Public License", ("1.0", "1.1", "2.0")),
    "EPL": ("Eclipse Public License", ("1.0", "2.0")),
    "CDDL": ("Common Development and Distribution License", ("1.0", "1.1")),
    "Artistic": ("Artistic License", ("1.0", "2.0")),
} | {short: (long, versions) for short, (long, _, versions) in _GNU.items()}
_PARTS = {
    "BY": ["Attribution"], "NC": ["NonCommercial", "Non-Commercial"], "SA": ["ShareAlike", "Share Alike"],
    "ND": ["NoDerivatives", "NoDerivs", "No Derivative Works"],
}
_CC = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
_APPENDIX = re.compile(r"\n\s*(?:END OF TERMS AND CONDITIONS|ADDENDUM: How|EXHIBIT A -|Exhibit A - )")


def common_templates() -> list[tuple[str, str]]:
    """(label, text) of notices, headers, identifier tags and whole licence texts.

    A label is the licence's identifier and the kind of template.  Whole texts
    end before their appendix, which many copies leave out.
    """
    found = list(NOTICES.items())
    tags = {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "CC0-1.0", "Unlicense", "Zlib", "BSL-1.0", "OFL-1.1", "LGPL-2.0"}
    found += [(f"{label} notice", f"{lead} {name}") for lead in _LEADS for label, names in _NAMED.items() for name in names]
    found += [("CC0-1.0 notice", "Licensed under CC0"), ("CC0-1.0 notice", "Licensed under CC0 1.0")]
    for short, (long, versions) in _VERSIONED.items():
        found += [(f"{short} notice", f"{lead} {name}") for lead in _LEADS for name in (long, short)]
        for version in versions:
            label = f"{short}-{version if '.' in version else version + '.0'}"
            tags.add(label)
            for v in {version, version.removesuffix(".0"), label.removeprefix(f"{short}-")}:
                names = [f"{name} {mark}{v}" for name in (long, short) for mark in ("version ", "v", "")]
                names += [f"{short}v{v}", f"{short} {v} License"]
                found += [(f"{label} notice", f"{lead} {name}") for lead in _LEADS for name in names]
    for kind in _CC:
        spelled = ["-".join(p) for p in product(*(_PARTS[p] for p in kind.split("-")))]
        found += [(f"CC-{kind} notice", f"Licensed under {name}") for name in [f"CC {kind}", *(f"a Creative Commons {s} License" for s in spelled)]]
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            label = f"CC-{kind}-{version}"
            tags.add(label)
            names = [f"CC {kind} {version}", *(f"a Creative Commons {s} {version} License" for s in spelled)]
            found += [(f"{label} notice", f"Licensed under {name}") for name in names]
    found += [(f"{tag} tag", f"SPDX-License-Identifier: {tag}") for tag in sorted(tags)]
    found += [(f"{tag} notice", f"{lead} {tag}") for lead in ("Licensed under", *_LEADS) for tag in sorted(tags) if not tag.startswith("CC")]
    for path in sorted((Path(__file__).parent / "licenses").glob("*.txt")):
        found.append((f"{path.stem} text", _APPENDIX.split(path.read_text(encoding="utf-8"))[0]))
    return found


def license_names() -> dict[str, str]:
    """Identifier of each licence by the names that follow "licensed under the" and the like."""
    leads = (*(f"{lead} " for lead in _LEADS), "Licensed under a ", "Licensed under ", "SPDX-License-Identifier: ")
    found = {}
    for label, text in common_templates():
        license, _, kind = label.rpartition(" ")
        lead = next((lead for lead in leads if text.startswith(lead)), None)
        if lead and kind in ("notice", "tag"):
            name = text.removeprefix(lead)
            # "Apache" or "Artistic" alone is as often no licence.
            if " " in name or kind == "tag" or not name.istitle():
                found.setdefault(name, license)
    return found
