"""Phrases and templates for the license scanner, each mapped to its license label."""

# License names, matched exactly as consecutive words anywhere in a text.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices and distinctive sentences of common licenses, matched even if partly reworded or line-wrapped.
TEMPLATES = {
    "GNU Affero General Public License": "agpl",
    "All rights reserved": "all-rights-reserved",
    "Licensed under the Apache License, Version 2.0": "apache",
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0": "apache",
    "SPDX-License-Identifier: Apache-2.0": "apache",
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met": "bsd",
    "SPDX-License-Identifier: BSD": "bsd",
    "Distributed under the Boost Software License, Version 1.0": "bsl",
    "Creative Commons Attribution 4.0": "cc-by",
    "CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0 Universal": "cc0",
    "Eclipse Public License": "epl",
    "GNU Free Documentation License": "gfdl",
    "GNU General Public License": "gpl",
    "SPDX-License-Identifier: GPL": "gpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted": "isc",
    "GNU Lesser General Public License": "lgpl",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the Software), to deal in the Software without restriction": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
}
