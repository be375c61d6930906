"""Wordings by which texts state their licence, by licence identifier.

A full licence text is known by its opening, so that it is also found where its end is cut off.
"""

from __future__ import annotations

_GNU = "GNU {kind}General Public License as published by the Free Software Foundation, either version {version} of the License"
_ONLY = "GNU {kind}General Public License version {version}"
_WORK = "This work is licensed under a Creative Commons {kind} {version} International License."


def _gnu(short: str, kind: str, version: str, *more: str) -> tuple[str, ...]:
    whole = version.removesuffix(".0")
    long = [text.format(kind=kind, version=whole) for text in (_GNU, _ONLY)]
    return (
        *long, f"GNU {kind}General Public License v{whole}", f"licensed under the {short}v{whole}", f"licensed under the GNU {short} version {whole}",
        f"SPDX-License-Identifier: {short}-{version}", *more,
    )


def _creative_commons(short: str, kind: str, version: str) -> tuple[str, ...]:
    return (
        _WORK.format(kind=kind, version=version), f"Creative Commons {kind} {version}", f"{kind} {version} International",
        f"licensed under CC {short} {version}", f"creativecommons.org/licenses/{short.lower()}/{version}", f"SPDX-License-Identifier: CC-{short}-{version}",
    )


_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)

LICENSE_NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0", "Apache License 2.0", "SPDX-License-Identifier: Apache-2.0"),
    "MIT": ("Released under the MIT License.", "The MIT License", "SPDX-License-Identifier: MIT"),
    "MIT-permission": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software",),
    "BSD-2-Clause": (_BSD + " THIS SOFTWARE IS PROVIDED BY", "BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause"),
    "BSD-3-Clause": (
        _BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission.",
        "BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "BSD": ("released under the BSD License", "licensed under the BSD License", "governed by a BSD-style license"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
        "licensed under the ISC License", "released under the ISC License", "SPDX-License-Identifier: ISC",
    ),
    "GPL-1.0": _gnu("GPL", "", "1.0", "GNU GENERAL PUBLIC LICENSE Version 1, February 1989"),
    "GPL-2.0": _gnu("GPL", "", "2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    "GPL-3.0": _gnu("GPL", "", "3.0", "This work is licensed under the GNU General Public License, version 3.", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    "LGPL-2.0": _gnu("LGPL", "Library ", "2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    "LGPL-2.1": _gnu("LGPL", "Lesser ", "2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    "LGPL-3.0": _gnu("LGPL", "Lesser ", "3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    "AGPL-3.0": _gnu("AGPL", "Affero ", "3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    "MPL-1.1": ("Mozilla Public License Version 1.1", "SPDX-License-Identifier: MPL-1.1"),
    "MPL-2.0": ("subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0", "Mozilla Public License 2.0", "SPDX-License-Identifier: MPL-2.0"),
    "EPL-2.0": ("Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License - v 2.0", "Eclipse Public License 2.0", "SPDX-License-Identifier: EPL-2.0"),
    "BSL-1.0": ("Boost Software License - Version 1.0", "to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", "SPDX-License-Identifier: BSL-1.0"),
    "OFL-1.1": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software", "SIL Open Font License, Version 1.1",
        "SPDX-License-Identifier: OFL-1.1",
    ),
    "Unicode-3.0": ("Permission is hereby granted, free of charge, to any person obtaining a copy of data files and any associated documentation",),
    "Artistic-1.0": ('The "Artistic License" Preamble', "SPDX-License-Identifier: Artistic-1.0"),
    **{f"GFDL-{version}": (f"GNU Free Documentation License, Version {version}", f"SPDX-License-Identifier: GFDL-{version}") for version in ("1.1", "1.2", "1.3")},
    "Unlicense": ("This is free and unencumbered software released into the public domain", "SPDX-License-Identifier: Unlicense"),
    "CC0-1.0": ("CC0 1.0 Universal", "creativecommons.org/publicdomain/zero/1.0", "SPDX-License-Identifier: CC0-1.0"),
    **{
        f"CC-{short}-{version}": _creative_commons(short, kind, version)
        for version in ("2.0", "2.5", "3.0", "4.0")
        for short, kind in {
            "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        }.items()
    },
    "all-rights-reserved": ("All rights reserved.",),
}
