"""Wordings by which common licences are granted or named, as (licence, wording).

Whole licence texts are in the folder ``whole_licences``, one file for each
licence. The notices and lines here name a licence, or give the first part of its
text, which often stands alone.
"""

from __future__ import annotations

from importlib import resources


def _whole_texts() -> list[tuple[str, str]]:
    files = sorted(resources.files("diskledger.llm").joinpath("whole_licences").iterdir(), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt")]


def _gnu_notice(thing: str, kind: str, version: str) -> str:
    return f"""This {thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public
    License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
    version."""


_GNU = [
    ("GPL-3.0", "General", "3"), ("GPL-2.0", "General", "2"), ("GPL-1.0", "General", "1"), ("AGPL-3.0", "Affero General", "3"),
    ("LGPL-3.0", "Lesser General", "3"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-2.0", "Library General", "2"),
]
_CC_PARTS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
_CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}
_CC = [(kind, version) for version in _CC_VERSIONS for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")]
_NAMED = [
    ("BSD", "BSD"), ("ISC", "ISC"), ("Zlib", "zlib"), ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause"),
    ("BSL-1.0", "Boost Software"), ("Artistic-1.0", "Artistic"),
]

LICENCE_TEXTS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    ),
    (
        "BSD",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-1.1", "Licensed under the Mozilla Public License, version 1.1."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    *((name, f"{begin} under the {called} License.") for name, called in _NAMED for begin in ("Released", "Licensed")),
    *((name, f"This work is licensed under the GNU {kind} Public License, version {version}.") for name, kind, version in _GNU),
    *((name, _gnu_notice(thing, kind, version)) for name, kind, version in _GNU for thing in ("program", "library")),
    *((f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.") for kind, version in _CC),
    *(
        (
            f"CC-{kind}-{version}",
            f"This work is licensed under a Creative Commons {'-'.join(_CC_PARTS[p] for p in kind.split('-'))} {version} {_CC_VERSIONS[version]} License.",
        )
        for kind, version in _CC
    ),
    *_whole_texts(),
]
