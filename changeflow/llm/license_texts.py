"""Wording of common licence notices, by licence identifier.

``<...>`` marks a place where a notice names its owner, year or project.
``{...}`` marks the words that name the licence and its version. They must stand
in a text as they are, for it would be another licence with a word more or less.
"""

#: Creative Commons licences: names of the parts, and what each version is called.
_PARTS = {"BY": "", "BY-SA": "-ShareAlike", "BY-NC": "-NonCommercial", "BY-ND": "-NoDerivatives"}
_PARTS |= {"BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives"}
_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

NOTICES: dict[str, list[str]] = {
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
        "Released under the {MIT License}.",
        "Licensed under the {MIT License}.",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "BSD-2-Clause": [
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce
        the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or
        other materials provided with the distribution.""",
    ],
    "BSD-3-Clause": [
        """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.""",
    ],
    "Apache-2.0": [
        """Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at <address> Unless required by applicable
        law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
        "Licensed under the {Apache License, Version 2.0}.",
    ],
    "GPL-3.0": [
        """This program is free software: you can redistribute it and/or modify it under the terms of the {GNU General
        Public License} as published by the Free Software Foundation, either {version 3 of the License}, or (at your
        option) any later version.""",
        "This work is licensed under the {GNU General Public License, version 3}.",
    ],
    "GPL-2.0": [
        """This program is free software; you can redistribute it and/or modify it under the terms of the {GNU General
        Public License} as published by the Free Software Foundation; either {version 2 of the License}, or (at your
        option) any later version.""",
        "This work is licensed under the {GNU General Public License, version 2}.",
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL
        was not distributed with this file, You can obtain one at <address>.""",
    ],
    "AGPL-3.0": [
        """This program is free software: you can redistribute it and/or modify it under the terms of the {GNU Affero
        General Public License} as published by the Free Software Foundation, either {version 3 of the License}, or
        (at your option) any later version.""",
        "This work is licensed under the {GNU Affero General Public License, version 3}.",
    ],
    "LGPL-3.0": [
        """This library is free software: you can redistribute it and/or modify it under the terms of the {GNU Lesser
        General Public License} as published by the Free Software Foundation, either {version 3 of the License}, or
        (at your option) any later version.""",
        "This work is licensed under the {GNU Lesser General Public License, version 3}.",
    ],
    "LGPL-2.1": [
        """This library is free software; you can redistribute it and/or modify it under the terms of the {GNU Lesser
        General Public License} as published by the Free Software Foundation; either {version 2.1 of the License}, or
        (at your option) any later version.""",
        "This work is licensed under the {GNU Lesser General Public License, version 2.1}.",
    ],
    "EPL-2.0": [
        """This program and the accompanying materials are made available under the terms of the {Eclipse Public
        License 2.0} which is available at <address>""",
    ],
    "EPL-1.0": [
        """This program and the accompanying materials are made available under the terms of the {Eclipse Public
        License v1.0} which accompanies this distribution, and is available at <address>""",
    ],
    "BSL-1.0": ["Distributed under the {Boost Software License, Version 1.0}."],
    "Zlib": [
        """Permission is granted to anyone to use this software for any purpose, including commercial applications,
        and to alter it and redistribute it freely, subject to the following restrictions: The origin of this
        software must not be misrepresented; you must not claim that you wrote the original software.""",
    ],
    "CC0-1.0": [
        """To the extent possible under law, the author has {waived all copyright} and related or neighboring rights
        to this work.""",
        "This work is licensed under a {Creative Commons Zero 1.0} Universal License.",
        "Licensed under {CC0 1.0}.",
    ],
    "Unlicense": [
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
    ],
}

for _part, _name in _PARTS.items():
    for _version, _kind in _VERSIONS.items():
        NOTICES[f"CC-{_part}-{_version}"] = [
            f"This work is licensed under a {{Creative Commons Attribution{_name} {_version}}} {_kind} License.",
            f"Licensed under {{CC {_part} {_version}}}.",
        ]
