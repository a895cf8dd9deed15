"""Reference texts for training the licence classifier and for template matching."""

# Common names for each licence family, including SPDX identifiers.
NAMES = {
    "MIT": ["the MIT License", "the MIT licence", "MIT", "the Expat License"],
    "Apache": [
        "the Apache License, Version 2.0",
        "the Apache License",
        "the Apache Software License",
        "Apache-2.0",
    ],
    "BSD": [
        "the BSD License",
        "the 3-Clause BSD License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "a BSD-style license",
    ],
    "ISC": ["the ISC License", "ISC"],
    "GPL": [
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU GPL",
        "GPL-2.0-only",
        "GPL-3.0-or-later",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": [
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
        "LGPLv3",
    ],
    "AGPL": [
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "AGPL-3.0",
        "AGPLv3",
    ],
    "MPL": [
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
        "MPL-2.0",
    ],
    "CC-BY": [
        "CC BY",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA": [
        "CC BY-SA",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike License",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial License",
    ],
    "CC-BY-ND": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives License",
    ],
    "public-domain": ["CC0", "CC0 1.0 Universal", "the Unlicense"],
    "proprietary": ["a proprietary license"],
}

# Excerpts from the official licence texts and standard notices.
NOTICES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ],
    **{
        family: [
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of {NAMES[family][0]} as published by the Free Software Foundation, either "
            "version 3 of the License, or (at your option) any later version."
        ]
        for family in ("GPL", "LGPL", "AGPL")
    },
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
}

# Licences outside the families above, used as training examples for the "unknown" class.
OTHER_LICENSE_NAMES = [
    "the Academic Free License",
    "the Artistic License 2.0",
    "the Boost Software License, Version 1.0",
    "the Common Development and Distribution License",
    "the Eclipse Public License, version 2.0",
    "the European Union Public Licence",
    "the GNU Free Documentation License",
    "the LaTeX Project Public License",
    "the Open Database License",
    "the Open Government Licence v3.0",
    "the SIL Open Font License",
    "the zlib License",
]

# Sentence templates with a placeholder for the licence name.
NOTICE_TEMPLATES = [
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "This project is made available under {}.",
    "Text is available under {}; additional terms may apply.",
    "Use of this source code is governed by {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

# Synthetic sentences that share vocabulary with licence notices but are not notices.
HARD_NEGATIVES = [
    "She studied at MIT and then moved to the coast.",
    "The Apache server was restarted under heavy load.",
    "You need a license to drive, and a copy of it must be in the car.",
    "He was released under a general amnesty.",
    "The gnu is not known to the general public.",
    "All seats are reserved, and all of them have the same rights.",
    "This work is a new version of the project.",
    "Please cc me by Friday.",
    "The software is available free of charge in the public library.",
    "It was a creative use of the commons.",
    "The text of this file is subject to change without notice.",
    "Version 2.0 was released and distributed in the spring.",
]
