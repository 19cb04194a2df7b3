"""Usual wordings of license notices: titles, headers, grants, links and identifiers."""

from __future__ import annotations

from collections import defaultdict


def _versions(number: str) -> list[str]:
    """Ways to write a version behind a license's name."""
    numbers = [number, number.removesuffix(".0")] if number.endswith(".0") else [number]
    return [f"{before}{n}" for n in numbers for before in ("", "version ", "v", "v. ")]


def _named() -> dict[str, list[str]]:
    """Titles of licenses with versions; under the bare name those that give no version."""
    found = defaultdict(list)
    for name, title, numbers in (
            ("Apache", "Apache License", ("2.0", "1.1", "1.0")), ("Apache", "Apache Software License", ("2.0", "1.1", "1.0")),
            ("MPL", "Mozilla Public License", ("2.0", "1.1", "1.0")), ("EPL", "Eclipse Public License", ("2.0", "1.0")),
            ("GPL", "GNU General Public License", ("3.0", "2.0", "1.0")), ("LGPL", "GNU Lesser General Public License", ("3.0", "2.1")),
            ("LGPL", "GNU Library General Public License", ("2.0",)), ("AGPL", "GNU Affero General Public License", ("3.0",)),
            ("GFDL", "GNU Free Documentation License", ("1.3", "1.2", "1.1")), ("BSL", "Boost Software License", ("1.0",)),
            ("OFL", "SIL Open Font License", ("1.1", "1.0")), ("Artistic", "Artistic License", ("2.0", "1.0")),
            ("EUPL", "European Union Public License", ("1.2", "1.1"))):
        found[name] += [title, f"{name} License", f"License: {name}"]
        for number in numbers:
            found[f"{name}-{number}"] += [form for v in _versions(number) for form in (
                f"{title} {v}", f"{name} {v}", f"{name} {v} License", f"{name}{v}", f"{name}-{v}", f"{name}-{v} License")]
            found[f"{name}-{number}"] += [f"version {n} of the {title}" for n in {number, number.removesuffix(".0")}]
            found[f"{name}-{number}"] += [f"SPDX-License-Identifier: {name}-{number}{end}" for end in ("", "-only", "-or-later")]
    for name, title in (("GPL", "General"), ("LGPL", "Lesser General"), ("LGPL", "Library General"), ("AGPL", "Affero General")):
        terms = f"you can redistribute it and/or modify it under the terms of the GNU {title} Public License"
        found[name].append(terms)
        for number in ("1", "2", "2.1", "3"):
            found[f"{name}-{number if '.' in number else number + '.0'}"] += [
                f"This work is licensed under the GNU {title} Public License, version {number}",
                f"{terms} as published by the Free Software Foundation, either version {number} of the License, or (at your option) any later version",
                f"{terms} as published by the Free Software Foundation, version {number} of the License",
                f"{terms} version {number} as published by the Free Software Foundation"]
    return found


def _creative_commons() -> dict[str, list[str]]:
    found = defaultdict(list)
    for code, words in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                        ("BY-ND", "Attribution-NoDerivatives"), ("BY-ND", "Attribution-NoDerivs"),
                        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs")):
        spaced = words.replace("-", " ")
        found[f"CC-{code}"] += [f"Creative Commons {w} License" for w in (words, spaced)] + [f"CC {code} License", f"CC-{code} License"]
        for number, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic")):
            found[f"CC-{code}-{number}"] += [f"Licensed under CC {code} {number}", f"CC {code} {number}", f"CC-{code} {number}", f"CC-{code}-{number}",
                                             f"creativecommons.org/licenses/{code}/{number}", f"SPDX-License-Identifier: CC-{code}-{number}"]
            for w in (words, spaced):
                title = f"Creative Commons {w} {number}"
                found[f"CC-{code}-{number}"] += [
                    title, f"{title} License", f"{title} {scope}", f"{title} {scope} License", f"Creative Commons {w} License {number}",
                    f"{w} {number} {scope} (CC {code} {number})", f"This work is licensed under a {title} {scope} License. To view a copy of this "
                    f"license, visit http://creativecommons.org/licenses/{code}/{number}"]
    return found


#: Wordings by SPDX identifier; a license's name alone where the wording gives no version, and ``/grant`` for the text that grants the rights.
NOTICES: dict[str, list[str]] = defaultdict(list, _named() | _creative_commons())
for _name, _wordings in {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "Apache-1.1": ["Licensed under the Apache Software License, Version 1.1"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "MIT License", "MIT/X11 License", "Expat License", "MIT licensed",
            "MIT-licensed", "License: MIT", "SPDX-License-Identifier: MIT", "opensource.org/licenses/MIT"],
    "MIT/grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                  "documentation files, to deal in the Software without restriction",
                  "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                  "documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to "
                  "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"],
    "ISC": ["ISC License", "License: ISC", "SPDX-License-Identifier: ISC"],
    "ISC/grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Zlib": ["zlib License", "zlib/libpng License", "SPDX-License-Identifier: Zlib"],
    "Zlib/grant": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
                   "redistribute it freely"],
    "BSL-1.0/grant": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                      "accompanying documentation covered by this license"],
    "BSD": ["BSD License", "BSD-style License", "BSD licensed", "License: BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD 2-Clause Simplified License", "FreeBSD License",
                     "BSD-2-Clause License", "License: BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License",
                     "BSD 3-Clause New or Revised License", "BSD-3-Clause License", "License: BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"],
    "BSD/grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                  "the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain", "The Unlicense", "SPDX-License-Identifier: Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0", "CC0-1.0", "CC0 License", "Creative Commons Zero", "Creative Commons CC0",
                "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication", "creativecommons.org/publicdomain/zero/1.0",
                "SPDX-License-Identifier: CC0-1.0"],
    "WTFPL": ["Do What The Fuck You Want To Public License", "SPDX-License-Identifier: WTFPL"],
}.items():
    NOTICES[_name] = [*NOTICES[_name], *_wordings]
NOTICES = dict(NOTICES)
