"""Licence notice texts and patterns used to train the classifier and confirm its predictions."""

from itertools import product

UNKNOWN = "unknown"

# Common phrasings of a licence declaration.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "This work is licensed under {}.",
    "This project is licensed under the terms of {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Published under {}.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Names and SPDX identifiers of the licences in each family.
LICENSE_NAMES = {
    "agpl": (
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "AGPLv3",
        "AGPL-3.0",
    ),
    "apache": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache Software License",
        "Apache-2.0",
    ),
    "bsd": (
        "the BSD License",
        "the BSD 3-Clause License",
        "a BSD-style license",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ),
    "cc-by": (
        "a Creative Commons Attribution 4.0 International License",
        "CC BY 3.0",
        "CC BY 4.0",
    ),
    "cc-by-nc": (
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 3.0",
        "CC BY-NC 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 4.0",
    ),
    "cc-by-nd": (
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 3.0",
        "CC BY-ND 4.0",
    ),
    "cc-by-sa": (
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
    ),
    "gpl": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPLv2",
        "GPLv3",
        "GPL-2.0",
        "GPL-3.0",
    ),
    "lgpl": (
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "mit": ("the MIT License", "an MIT-style license", "the Expat License", "MIT"),
    "mpl": (
        "the Mozilla Public License",
        "the Mozilla Public License, version 2.0",
        "MPL-2.0",
    ),
    "public-domain": ("CC0 1.0 Universal", "CC0-1.0", "the Unlicense"),
}

# Sentences from the licence texts and their standard headers.
LICENSE_PASSAGES = {
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright the authors. All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
}

# Negative examples: licences outside the listed families, and sentences that only resemble notices.
OTHER_LICENSE_NAMES = (
    "the Artistic License 2.0",
    "the Eclipse Public License",
    "a separate agreement",
)
HARD_NEGATIVES = (
    "The general public was invited to the opening.",
    "She studied at MIT and later renewed her driving license.",
    "The Apache server was upgraded to version 2.0.",
    "All seats are reserved, and all passengers know their rights.",
    "He was released under the terms of the treaty.",
    "The bar is licensed under state law.",
    "The gnu is a large antelope.",
    "Permission is granted to park here free of charge.",
    "This work is funded by a creative arts foundation.",
    "Mozilla published the source code of its browser.",
)

# The patterns below expect lowercase words and sentence terminators separated by single spaces.
LICENSE_PATTERN = "licen[cs]es?"
CREATIVE_COMMONS_PATTERN = "(?:cc|creative commons) (?:by|attribution)"
NAME_PATTERNS = {
    "agpl": r"affero (?:general public|gpl)|agpl(?:v?\d)?",
    "apache": rf"apache (?:(?:software )?{LICENSE_PATTERN}|v?[12]|licen[cs]ed)",
    "bsd": r"(?:\d clause |new |modified |simplified )?bsd",
    "cc-by": f"{CREATIVE_COMMONS_PATTERN}(?! (?:nc|nd|sa|non ?commercial|no ?deriv[a-z]*|share ?alike) )",
    "cc-by-nc": f"{CREATIVE_COMMONS_PATTERN} (?:nc|non ?commercial)",
    "cc-by-nd": f"{CREATIVE_COMMONS_PATTERN} (?:nd|no ?deriv[a-z]*)",
    "cc-by-sa": f"{CREATIVE_COMMONS_PATTERN} (?:sa|share ?alike)",
    "gpl": rf"general public {LICENSE_PATTERN}|gpl(?:v?\d)?",
    "lgpl": r"(?:lesser|library) (?:general public|gpl)|lgpl(?:v?\d)?",
    "mit": rf"(?:mit|expat) (?:(?:style )?{LICENSE_PATTERN}|licen[cs]ed|\.)",
    "mpl": rf"mozilla public {LICENSE_PATTERN}|mpl(?:v?\d)?",
    "public-domain": "cc0|creative commons zero|unlicense",
}
GRANTING_VERBS = (
    "(?:re)?licen[cs]e[ds]?|release[ds]?|(?:re)?distribut(?:e[ds]?|able)|publish(?:e[ds])?"
    "|available|provided?|offer(?:ed)?|shared?|supplied|ship(?:s|ped)?|comes?|falls?|placed|put"
    "|(?:re)?used?|copy|copied|modify|modified|open sourced?|free software"
)
GRANT_PHRASES = (
    rf"(?:{GRANTING_VERBS})(?: (?!not |never )[^ .!?]+){{0,8}} under|(?:is|are) under"
    "|(?:covered|governed) (?:by|under)|subject to|licen[cs]ed (?:as|with)|licen[cs]e is"
)
FILLER_WORDS = (
    r"the|an?|terms|and|conditions|of|either|gnu|version|v?\d|permissive|standard"
)
NEGATIONS = "not|cannot|never|no longer|[a-z]{1,6}n t"


def grant_pattern(family: str) -> str | None:
    """Return a regex matching a licence grant for ``family``, or None if it has no name pattern."""
    if not (name_pattern := NAME_PATTERNS.get(family)):
        return None
    not_negated = f"(?<! (?:{NEGATIONS}))(?<! (?:{NEGATIONS}) [a-z]{{1,12}})"
    grant_phrase = f"(?:{GRANT_PHRASES})(?: (?:{FILLER_WORDS})){{0,12}}"
    adjective_form = "(?:is|are)(?=(?: [^ .!?]+){1,6} licen[cs]ed )"
    return f"{not_negated} (?:{grant_phrase}|{adjective_form}) (?:{name_pattern}) "


def labelled_notices() -> list[dict[str, str]]:
    """Return all built-in notices and negative examples as ``family`` and ``text`` records."""
    names = {**LICENSE_NAMES, UNKNOWN: OTHER_LICENSE_NAMES}
    texts = {**LICENSE_PASSAGES, UNKNOWN: HARD_NEGATIVES}
    templated = [
        {"family": family, "text": template.format(name)}
        for family in names
        for template, name in product(NOTICE_TEMPLATES, names[family])
    ]
    return templated + [
        {"family": family, "text": text} for family in texts for text in texts[family]
    ]
