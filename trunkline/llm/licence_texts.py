"""Licence names and standard notices, used to train the licence classifier and validate its predictions."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceFamily:
    """A licence family's usage ``terms``, known ``names`` and sentences from its standard ``notices``."""

    terms: str
    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _build_gnu_notices(title: str) -> tuple[str, ...]:
    return (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} "
        "as published by the Free Software Foundation",
        f"You should have received a copy of the {title} along with this program.",
        f"See the {title} for more details.",
    )


def _build_creative_commons_names(*variants: tuple[str, str]) -> tuple[str, ...]:
    return tuple(
        name
        for code, title in variants
        for name in (
            f"CC {code}",
            f"Creative Commons {title}",
            f"creativecommons.org/licenses/{code.lower()}",
        )
    )


# Ordered from most to least restrictive.
FAMILIES = {
    "proprietary": LicenceFamily(
        "restricted",
        ("proprietary license", "End User License Agreement"),
        (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
    ),
    "CC-BY-NC": LicenceFamily(
        "non-commercial",
        _build_creative_commons_names(
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ),
    ),
    "CC-BY-ND": LicenceFamily(
        "restricted",
        _build_creative_commons_names(("BY-ND", "Attribution-NoDerivatives")),
    ),
    "AGPL": LicenceFamily(
        "copyleft",
        ("AGPL", "AGPLv3", "GNU Affero General Public License"),
        _build_gnu_notices("GNU Affero General Public License"),
    ),
    "GPL": LicenceFamily(
        "copyleft",
        ("GPL", "GNU GPL", "GPLv2", "GPLv3", "GNU General Public License"),
        _build_gnu_notices("GNU General Public License"),
    ),
    "CC-BY-SA": LicenceFamily(
        "copyleft", _build_creative_commons_names(("BY-SA", "Attribution-ShareAlike"))
    ),
    "LGPL": LicenceFamily(
        "copyleft",
        ("LGPL", "LGPLv3", "GNU Lesser General Public License"),
        _build_gnu_notices("GNU Lesser General Public License"),
    ),
    "MPL": LicenceFamily(
        "copyleft",
        ("MPL", "Mozilla Public License"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "If a copy of the MPL was not distributed with this file, You can obtain one at",
        ),
    ),
    "CC-BY": LicenceFamily(
        "permissive", _build_creative_commons_names(("BY", "Attribution"))
    ),
    "Apache": LicenceFamily(
        "permissive",
        ("Apache License", "Apache-2.0", "Apache Software License"),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under the License is "
            'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
            "See the License for the specific language governing permissions and limitations under the License.",
        ),
    ),
    "BSD": LicenceFamily(
        "permissive",
        ("BSD", "BSD License", "BSD-2-Clause", "BSD 3-Clause License"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and "
            "the following disclaimer.",
        ),
    ),
    "MIT": LicenceFamily(
        "permissive",
        ("MIT", "MIT License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    "public-domain": LicenceFamily(
        "permissive",
        ("CC0", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
            "This work is in the public domain.",
        ),
    ),
}

# Templates for statements that declare which licence applies.
STATEMENT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "This work is licensed under a {}.",
    "This work is licensed under the {}.",
    "This project is licensed under the terms of the {}.",
    "Released under the {}.",
    "Distributed under the {}. See LICENSE for more information.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "Published under a {} licence.",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Lizenziert unter der {}.",
    "Publié sous licence {}.",
    "Publicado bajo la licencia {}.",
)
VERSIONS = (
    "",
    "",
    "",
    " 1.0",
    " 2.0",
    " 3.0",
    " 4.0",
    " 4.0 International",
    ", version 3",
    ", Version 2.0",
)

# Licences outside the known families, used as training examples for the unknown class.
OTHER_LICENCES = (
    "Artistic License",
    "Boost Software License",
    "Eclipse Public License",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "Open Database License",
    "Open Government Licence",
    "SIL Open Font License",
    "zlib License",
)

# Sentences that contain licence keywords but do not grant or reserve any rights.
HARD_NEGATIVES = (
    "They studied at MIT and later taught there.",
    "Er kommt mit dem Zug, und sie fährt mit.",
    "The Apache web server was down for an hour.",
    "You need a driving license to rent a car.",
    "The restaurant is licensed to sell wine.",
    "The pilot's license was renewed.",
    "Her hunting licence ran out.",
    "A license plate fell off.",
    "The bank lost its license.",
    "The prisoner was released under the terms of an amnesty.",
    "The general public is invited to the opening.",
    "All seats are reserved, and all rights of way remain open.",
    "Put me on cc by tomorrow.",
    "This work is part of a larger project, now in version 3.",
    "The cat sleeps under the table.",
    "More information is available under the second heading.",
    "The commons were once a creative place.",
)
