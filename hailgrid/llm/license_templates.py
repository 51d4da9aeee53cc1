"""Text templates used to train the licence classifier and confirm its predictions."""

# Standard notices and common short statements, keyed by licence family.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Distributed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ),
    "BSD": (
        "Distributed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met.",
    ),
    "ISC": (
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted.",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License, version 2 or later.",
        "Distributed under the GNU GPL.",
        "SPDX-License-Identifier: GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation.",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License.",
        "SPDX-License-Identifier: LGPL",
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation.",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License.",
        "SPDX-License-Identifier: AGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Affero General Public License as published by the Free Software Foundation.",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International"
        " License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International"
        " License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International"
        " License.",
    ),
    "Public-Domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is marked with CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "Proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced or transmitted in any form or by any means"
        " without the prior written permission of the publisher.",
    ),
}

# Licence statements that belong to none of the families above.
OTHER_TERMS = (
    "Licensed under the Eclipse Public License, version 2.0.",
    "Released under the Artistic License.",
    "Distributed under the Boost Software License, Version 1.0.",
    "This work is licensed under the Open Government Licence.",
    "This font is licensed under the SIL Open Font License, Version 1.1.",
    "This database is made available under the Open Database License.",
    "This project is licensed under the terms of the zlib license.",
    "Licensed under the European Union Public Licence.",
    "Released under a custom license; see the license file for its terms.",
    "Licensed under the GNU Free Documentation License.",
    "Use of this software is subject to the terms of the end user license agreement.",
    "You may use this material for research purposes only, under the terms of this license.",
    "SPDX-License-Identifier: EPL-2.0",
    "SPDX-License-Identifier: CDDL-1.0",
)

# Ordinary prose that shares words with licence notices but states no terms.
HARD_NEGATIVES = (
    "She studied physics at MIT and later taught there.",
    "The Apache web server was restarted after the upgrade to version 2.4.",
    "A gnu is a large antelope that the general public rarely sees.",
    "He lost his driving license and had to take the bus to work.",
    "All seats are reserved, and all guests have the same rights.",
    "The prisoner was released under the terms of an amnesty.",
    "The restaurant is licensed to sell wine, and entry is free of charge.",
    "This program reads the source code of a file and prints it in binary form.",
    "The House of Commons debated funding for the creative industries.",
    "This work is part of a project that was published by the foundation.",
    "Send the report by noon, with a cc to the library.",
    "The cat slept under the table, and it is there that we found it.",
)
