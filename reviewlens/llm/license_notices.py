"""Notices that authors put on their work, by SPDX-style name, in the usual wordings."""

from __future__ import annotations

_GNU = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by "
    "the Free Software Foundation"
)


def _gnu(name: str, short: str, version: str) -> dict[str, tuple[str, ...]]:
    """Wordings of one version of a GNU license: named alone, as the only one, or with later ones."""
    notice = "This program " + _GNU.format(name)
    return {
        f"{short}-{version}": (
            f"This work is licensed under the GNU {name}, version {version.removesuffix('.0')}.",
            f"Licensed under the GNU {name} v{version}",
            f"Released under the {short} v{version} license",
            f"{notice}, version {version.removesuffix('.0')} of the License.",
        ),
        f"{short}-{version}-only": (f"SPDX-License-Identifier: {short}-{version}-only",),
        f"{short}-{version}-or-later": (
            f"{notice}, either version {version.removesuffix('.0')} of the License, or (at your option) any later version.",
            f"SPDX-License-Identifier: {short}-{version}-or-later",
        ),
    }


def _creative_commons() -> dict[str, tuple[str, ...]]:
    found = {}
    parts = {"BY": "", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-NC-SA", "BY-ND", "BY-NC-ND"):
        name = "-".join(["Attribution", *(parts[p] for p in kind.split("-")[1:])])
        for version, area in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            found[f"CC-{kind}-{version}"] = (
                f"Licensed under CC {kind} {version}.",
                f"This work is licensed under a Creative Commons {name} {version} {area} License.",
            )
    return found


NOTICES: dict[str, str | tuple[str, ...]] = {
    "All-rights-reserved": "All rights reserved.",
    "MIT": ("Released under the MIT License.", "SPDX-License-Identifier: MIT"),
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software"
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "GPL-notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation"
    ),
    "LGPL-notice": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
    "Lesser General Public License as published by the Free Software Foundation",
    "AGPL-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "Affero General Public License as published by the Free Software Foundation",
    **_gnu("General Public License", "GPL", "2.0"),
    **_gnu("General Public License", "GPL", "3.0"),
    **_gnu("Library General Public License", "LGPL", "2.0"),
    **_gnu("Lesser General Public License", "LGPL", "2.1"),
    **_gnu("Lesser General Public License", "LGPL", "3.0"),
    **_gnu("Affero General Public License", "AGPL", "3.0"),
    "GFDL": "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
    "Documentation License",
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause"),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
    ),
    "ISC": (
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0",
    ),
    "EPL-1.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
        "Licensed under the Eclipse Public License, version 1.0",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License, version 2.0",
    ),
    "EUPL-1.2": "Licensed under the European Union Public Licence, version 1.2",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "Zlib": (
        "Released under the zlib License.",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software.",
    ),
    "Artistic-2.0": "Licensed under the Artistic License 2.0",
    "WTFPL": "Do What The Fuck You Want To Public License",
    "Unlicense": (
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": (
        "Released under CC0 1.0.",
        "This work is licensed under CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ),
    **_creative_commons(),
}
