"""Wordings of licences: whole texts (one file each, named by SPDX identifier), notices and names."""

from __future__ import annotations

from importlib.resources import files

WARRANTY = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
            "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
            "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
            "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
            "IN THE SOFTWARE.")
BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met")
BSD_CLAUSES = (BSD_START + ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions "
               "and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this "
               "list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
               "distribution. ")
BSD_THIRD = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission. ")
BSD_END = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
           "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
           "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
           "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
           "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
           "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
           "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
ISC_START = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ISC_END = ("THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
           "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
           "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
           "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
           "PERFORMANCE OF THIS SOFTWARE.")
MIT_START = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "documentation files (the \"Software\"), to deal in the Software without restriction")
FREE = "is free software{} you can redistribute it and/or modify it under the terms of the "
PUBLISHED = " as published by the Free Software Foundation"

#: Notices that licences ask for or that stand for them, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("MIT", "Released under the MIT License."),
    ("MIT", MIT_START),
    ("MIT", MIT_START + ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software. " + WARRANTY),
    ("LicenseRef-BSD", BSD_START),
    ("BSD-2-Clause", BSD_CLAUSES + BSD_END),
    ("BSD-3-Clause", BSD_CLAUSES + BSD_THIRD + BSD_END),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    *((f"{name}-{version}" + ".0" * ("." not in version), text.format(mark) + license + rest.format(version))
      for name, license, versions in [("GPL", "GNU General Public License", "23"), ("AGPL", "GNU Affero General Public License", "3"),
                                      ("LGPL", "GNU Lesser General Public License", ["2.1", "3"]),
                                      ("LGPL", "GNU Library General Public License", "2")]
      for version in versions
      for text, mark in [("This program " + FREE, ":"), ("under the terms of the ", "")]
      for rest in [PUBLISHED + ", either version {} of the License", PUBLISHED + ", version {} of the License",
                   " version {}" + PUBLISHED]),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("ISC", ISC_START),
    ("ISC", ISC_START + ", provided that the above copyright notice and this permission notice appear in all copies. " + ISC_END),
    ("0BSD", ISC_START + ". " + ISC_END),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
             "for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
                "execute, and transmit the Software"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]


def whole_texts() -> list[tuple[str, str]]:
    """The whole texts of the longer licences."""
    return sorted((file.name.removesuffix(".txt"), file.read_text("utf-8"))
                  for file in files(__name__).iterdir() if file.name.endswith(".txt"))


def names() -> list[tuple[str, str]]:
    """What texts call the licences; a name makes a notice only after words such as "licensed under the"."""
    found = [(license, name) for license, known in {
        "MIT": ["MIT License", "MIT", "Expat License", "X11 License"],
        "Apache-1.1": ["Apache License 1.1", "Apache License Version 1.1", "Apache Software License 1.1", "Apache-1.1"],
        "Apache-2.0": [f"Apache{kind}{version}" for kind in (" License", " Software License", "", " Public License")
                       for version in (" 2.0", " Version 2.0", " v2.0", " v2", " V. 2.0", " 2", " Version 2")]
                      + ["Apache 2.0 License", "Apache 2 License", "Apache v2 License", "Apache License", "Apache Software License"],
        "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Two-Clause BSD", "Simplified BSD", "FreeBSD License"],
        "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "Three-Clause BSD", "New BSD", "Modified BSD", "Revised BSD"],
        "LicenseRef-BSD": ["BSD License", "BSD-style License", "BSD"],
        "ISC": ["ISC License", "ISC"], "0BSD": ["0BSD", "Zero-Clause BSD"], "Zlib": ["zlib License", "zlib"],
        "BSL-1.0": ["Boost Software License", "BSL-1.0"], "Unlicense": ["Unlicense"],
        "CC0-1.0": ["CC0", "CC0 1.0", "Creative Commons Zero", "CC0 1.0 Universal"],
        "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License Version 1.1", "MPL 1.1"],
        "MPL-2.0": ["Mozilla Public License", "Mozilla Public License 2.0", "Mozilla Public License Version 2.0",
                    "Mozilla Public License v2.0", "Mozilla Public License v. 2.0", "MPL 2.0", "MPL v2.0", "MPL"],
    }.items() for name in known]
    for short, long, any_version, versions in [
            ("GPL", "General Public License", "GPL-1.0-or-later", ["2", "3"]),
            ("LGPL", "Lesser General Public License", "LGPL-2.0-or-later", ["2.1", "3"]),
            ("LGPL", "Library General Public License", "LGPL-2.0-or-later", ["2"]),
            ("AGPL", "Affero General Public License", "AGPL-3.0", ["3"])]:
        for name in (short, f"GNU {short}", long, f"GNU {long}"):
            found.append((any_version, name))
            for version in versions:
                license = f"{short}-{version}" + ".0" * ("." not in version)
                found += [(license, f"{name}{between}{number}") for between in (" ", " v", " v.", " version ", "v")
                          for number in {version, license.split("-")[1]}]
                found.append((license, f"version {version} of the {name}"))
    kinds = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        long = "-".join(kinds[part] for part in kind.split("-"))
        for version in ("4.0", "3.0", "2.5", "2.0"):
            found += [(f"CC-{kind}-{version}", name.format(version)) for name in (
                f"CC {kind} {{}}", f"CC-{kind} {{}} License", f"Creative Commons {kind} {{}}", f"Creative Commons {long} {{}}",
                f"Creative Commons {long} {{}} International License", f"Creative Commons {long} {{}} Unported License",
                f"Creative Commons {long} License {{}}")]
    return found
