"""Wordings by which texts and source files state their licence, with the licence's SPDX name.

A text that fits several wordings gets the name of the one it shares most with, so each version and relative of a
licence needs a wording of its own.  Long licences are known by their opening lines.
"""

_GNU = [("GPL-1.0", "General", "1", "February 1989", "1989"), ("GPL-2.0", "General", "2", "June 1991", "1989, 1991"),
        ("GPL-3.0", "General", "3", "29 June 2007", "2007"), ("LGPL-2.0", "Library General", "2", "June 1991", "1991"),
        ("LGPL-2.1", "Lesser General", "2.1", "February 1999", "1991, 1999"),
        ("LGPL-3.0", "Lesser General", "3", "29 June 2007", "2007"),
        ("AGPL-3.0", "Affero General", "3", "19 November 2007", "2007")]
_CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                     ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]


def _gnu_texts(name: str, kind: str, version: str, date: str, years: str) -> list[tuple[str, str]]:
    title = f"GNU {kind} Public License"
    texts = [f"This work is licensed under the {title}, version {version}.", f"Licensed under the {title}, version {version}.",
             f"Licensed under the {title} v{version if '.' in version else version + '.0'}.",
             f"{title} Version {version}, {date} Copyright (C) {years} Free Software Foundation, Inc."]
    for subject in ("program", "library"):
        start = f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the {title}"
        texts += [f"""{start} as published by the Free Software Foundation, either version {version} of the License, or (at your
                   option) any later version.""",
                  f"{start} version {version} as published by the Free Software Foundation."]
    return [(name, text) for text in texts]


def _creative_commons_texts(code: str, title: str) -> list[tuple[str, str]]:
    texts = [("4.0", f"""Creative Commons {title} 4.0 International Public License By exercising the Licensed Rights (defined below),
               You accept and agree to be bound by the terms and conditions of this Creative Commons {title} 4.0 International
               Public License""")]
    for version, reach in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        older = title if version == "4.0" else title.replace("NoDerivatives", "NoDerivs")
        texts += [(version, f"This work is licensed under a Creative Commons {older} {version} {reach} License."),
                  (version, f"Licensed under CC {code} {version}.")]
    return [(f"CC-{code}-{version}", text) for version, text in texts]


def _bsd_texts(*marks: str) -> list[tuple[str, str]]:
    """The BSD licences with their conditions marked so; the names that each owner fills in are left out."""
    start = f"""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
     following conditions are met: {marks[0]} Redistributions of source code must retain the above copyright notice, this list of
     conditions and the following disclaimer. {marks[1]} Redistributions in binary form must reproduce the above copyright
     notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
     distribution."""
    advertising = f"""{marks[2]} All advertising materials mentioning features or use of this software must display the following
     acknowledgement: This product includes software developed by"""
    end = "be used to endorse or promote products derived from this software without specific prior written permission."
    names = f"Neither the name of nor the names of its contributors may {end}"
    return [("BSD-2-Clause", start), ("BSD-3-Clause", f"{start} {marks[2]} {names}"),
            ("BSD-3-Clause", f"{start} {marks[2]} The name of the author may not {end}"),
            ("BSD-4-Clause", f"{start} {advertising} {marks[3]} {names}")]


LICENSE_TEXTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
     Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
     an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
     specific language governing permissions and limitations under the License."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
     documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
     rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
     persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
     and this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("Apache-2.0", """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE,
     REPRODUCTION, AND DISTRIBUTION"""),
    *[pair for row in _GNU for pair in _gnu_texts(*row)],
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    *_bsd_texts("", "", "", ""),
    *_bsd_texts("1.", "2.", "3.", "4."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
     granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
     not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("MPL-2.0", """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity that
     creates, contributes to the creation of, or owns Covered Software."""),
    *[pair for row in _CREATIVE_COMMONS for pair in _creative_commons_texts(*row)],
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", """CC0 1.0 Universal CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE LEGAL SERVICES."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
