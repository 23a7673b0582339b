"""Signature rules for licence detection.

Each pattern is a regular expression matched against normalised text (lowercase words joined by
single spaces), so ``CC BY-NC 4.0`` becomes ``cc by nc 4 0``. Matches must start and end on a word
boundary. Uppercase words are the rule's keywords: every match contains all of them as whole words,
and the pattern is only evaluated on texts that contain them all.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# Label for negative rules, which emit no detection and only suppress matches within their span.
NO_LICENSE = "-"


@dataclass(frozen=True)
class Rule:
    """A licence signature. ``priority`` resolves overlaps; ``pinned`` matches are always kept."""

    label: str
    pattern: str
    priority: int
    confidence: float
    pinned: bool = False

    def __post_init__(self) -> None:
        if not self.keywords:
            raise ValueError(f"The pattern {self.pattern!r} has no keyword in capitals")

    @property
    def keywords(self) -> frozenset[str]:
        """The keywords a text must contain for the pattern to be evaluated."""
        return frozenset(
            word.lower() for word in re.findall(r"[A-Z][A-Z0-9]+", self.pattern)
        )


def _parse_rule_tier(
    table: str, priority: int, confidence: float, pinned: bool = False
) -> list[Rule]:
    entries = (line.split(maxsplit=1) for line in table.strip().splitlines())
    return [
        Rule(label, pattern, priority, confidence, pinned) for label, pattern in entries
    ]


# Phrases that are always reported, regardless of overlapping matches.
_PINNED_PATTERNS = r"""
mit             UNDER THE MIT LICENSE
apache-2        APACHE LICENSE VERSION 2
cc-by-nc        CC BY NC
"""

# Negations and false positives that resemble a licence statement.
_NEGATIVE_PATTERNS = r"""
-   NOT (?:yet )?(?:in|part of|released into|dedicated to) the PUBLIC DOMAIN
-   PUBLIC DOMAIN (?:names?|registry|registrar|suffix)
-   NOT (?:licen[sc]ed|released|available) UNDER (?:the )?(?:gnu )?[al]?gpl(?: ?v?\d(?: \d)?)?
-   NOT (?:licen[sc]ed|released|available) UNDER (?:the |an? )?(?:mit|bsd|apache|isc) licen[sc]e
-   NOT (?:licen[sc]ed|released|available) UNDER (?:an? )?CREATIVE COMMONS(?: licen[sc]e)?
-   (?:in)?compatible WITH (?:the )?(?:gnu )?GPL(?: v?\d(?: \d)?)?
-   (?:in)?compatible WITH the (?:gnu )?GENERAL PUBLIC licen[sc]e
-   (?:gnu )?GPL (?:in)?compatib(?:le|ility)
"""

# SPDX tags in source files.
_TAG_PATTERNS = r"""
mit             SPDX license identifier MIT
mit-0           SPDX license identifier MIT 0
apache-1.1      SPDX license identifier APACHE 1 1
apache-2        SPDX license identifier APACHE 2 0
bsd-0           SPDX license identifier 0bsd
bsd-2           SPDX license identifier BSD 2 clause
bsd-3           SPDX license identifier BSD 3 clause
bsd-4           SPDX license identifier BSD 4 clause
isc             SPDX license identifier ISC
gpl-2           SPDX license identifier GPL 2 0(?: only| or later)?
gpl-3           SPDX license identifier GPL 3 0(?: only| or later)?
lgpl-2          SPDX license identifier LGPL 2 0(?: only| or later)?
lgpl-2.1        SPDX license identifier LGPL 2 1(?: only| or later)?
lgpl-3          SPDX license identifier LGPL 3 0(?: only| or later)?
agpl-3          SPDX license identifier AGPL 3 0(?: only| or later)?
gfdl            SPDX license identifier GFDL 1 [123]
mpl-1.1         SPDX license identifier MPL 1 1
mpl-2           SPDX license identifier MPL 2 0
epl-1           SPDX license identifier EPL 1 0
epl-2           SPDX license identifier EPL 2 0
cddl            SPDX license identifier CDDL 1 [01]
eupl            SPDX license identifier EUPL 1 [012]
boost-1         SPDX license identifier BSL 1 0
busl-1.1        SPDX license identifier BUSL 1 1
zlib            SPDX license identifier ZLIB
unlicense       SPDX license identifier UNLICENSE
cc0             SPDX license identifier CC0 1 0
artistic-2      SPDX license identifier ARTISTIC 2 0
ofl-1.1         SPDX license identifier OFL 1 1
proprietary     SPDX license identifier (?:unlicensed|licenseref proprietary)
"""

# Sentences from the licence texts themselves.
_LICENSE_TEXT_PATTERNS = r"""
mit             PERMISSION is HEREBY granted free of charge to any person OBTAINING a copy
mit             this PERMISSION notice shall be included in all copies or SUBSTANTIAL portions
isc             PERMISSION to use copy modify and(?: or)? distribute this SOFTWARE for any purpose with or without FEE
bsd             REDISTRIBUTION and use in source and BINARY forms with or without modification
bsd             REDISTRIBUTIONS in BINARY form must reproduce the above copyright notice
bsd-3           NEITHER the names? of(?: [^ ]+){1,16} may be used to ENDORSE or promote
bsd-4           all ADVERTISING materials MENTIONING features or use of this software
apache-2        APACHE licen[sc]e version 2 0 JANUARY 2004
apache-2        licensed to the APACHE software FOUNDATION asf under one or more contributor
gpl-2           gnu GENERAL public license version 2 JUNE 1991
gpl-3           gnu GENERAL public license version 3 29 JUNE 2007
gpl-2           GENERAL public license as published by the free software FOUNDATION (?:either )?version 2
gpl-3           GENERAL public license as published by the free software FOUNDATION (?:either )?version 3
lgpl-2          LIBRARY general public license as published by the free software FOUNDATION (?:either )?version 2
lgpl-2.1        LESSER general public license as published by the free software FOUNDATION (?:either )?version 2(?: 1)?
lgpl-3          LESSER general public license as published by the free software FOUNDATION (?:either )?version 3
agpl-3          AFFERO general public license as published by the free software FOUNDATION (?:either )?version 3
gfdl            with no INVARIANT sections no front COVER texts and no back cover texts
mpl-2           this source code FORM is subject to the terms of the MOZILLA public license
epl             the ACCOMPANYING program is provided under the terms of this ECLIPSE public license
boost-1         PERMISSION is hereby granted free of charge to any person or ORGANIZATION obtaining
zlib            ALTERED source versions must be PLAINLY marked as such
unlicense       free and UNENCUMBERED software released into the public DOMAIN
cc0             has WAIVED all COPYRIGHT and related or neighbou?ring rights
ofl-1.1         PERMISSION is hereby granted free of charge to any person obtaining a copy of the FONT software
json            the SOFTWARE shall be used for good not EVIL
beerware        you think this STUFF is worth it you can buy me a BEER
postgresql      for any PURPOSE without fee and without a WRITTEN agreement is hereby granted
artistic        under the same TERMS as PERL (?:5 )?itself
fsf-permissive  COPYING and distribution of this file with or without modification are permitted in any MEDIUM
us-government   work of the (?:united states|u s|us) (?:federal )?GOVERNMENT and (?:is )?not subject to COPYRIGHT
proprietary     unauthori[sz]ed COPYING of this file via any medium is strictly PROHIBITED
proprietary     no PART of this (?:publication|book|work|document|website) may be REPRODUCED
"""

# Licence names with a version or conditions.
_VERSION_PATTERNS = r"""
apache-1.1      APACHE (?:software )?licen[sc]e (?:version |v ?)?1 1
apache-2        APACHE (?:software )?licen[sc]e (?:version |v ?)?2(?: 0)?
apache-2        APACHE v?2(?: 0)? licen[sc]ed?
apache-2        (?:under|licen[sc]e) (?:the )?APACHE v?2(?: 0)?
gpl-1           (?:gnu )?GENERAL PUBLIC licen[sc]e (?:gpl )?(?:version |v ?)?1(?: 0)?
gpl-2           (?:gnu )?GENERAL PUBLIC licen[sc]e (?:gpl )?(?:version |v ?)?2(?: 0)?
gpl-3           (?:gnu )?GENERAL PUBLIC licen[sc]e (?:gpl )?(?:version |v ?)?3(?: 0)?
gpl-2           VERSION 2 of the gnu GENERAL PUBLIC licen[sc]e
gpl-3           VERSION 3 of the gnu GENERAL PUBLIC licen[sc]e
gpl-2           (?:gnu )?GPL (?:version |v ?)?2(?: 0)?
gpl-3           (?:gnu )?GPL (?:version |v ?)?3(?: 0)?
gpl-2           GPLV2
gpl-3           GPLV3
lgpl-2          (?:gnu )?LIBRARY GENERAL public licen[sc]e (?:version |v ?)?2(?: 0)?
lgpl-2.1        (?:gnu )?LESSER GENERAL public licen[sc]e (?:lgpl )?(?:version |v ?)?2(?: [01])?
lgpl-3          (?:gnu )?LESSER GENERAL public licen[sc]e (?:lgpl )?(?:version |v ?)?3(?: 0)?
lgpl-2.1        (?:gnu )?LGPL (?:version |v ?)?2 1
lgpl-3          (?:gnu )?LGPL (?:version |v ?)?3(?: 0)?
lgpl-2.1        LGPLV2 1
lgpl-3          LGPLV3
agpl-3          (?:gnu )?AFFERO (?:general public licen[sc]e|gpl) (?:version |v ?)?3(?: 0)?
agpl-3          (?:gnu )?AGPL (?:version |v ?)?3(?: 0)?
agpl-3          AGPLV3
mpl-1.1         MOZILLA PUBLIC licen[sc]e (?:version |v ?)?1 1
mpl-2           MOZILLA PUBLIC licen[sc]e (?:version |v ?)?2(?: 0)?
mpl-1.1         MPL v?1 1
mpl-2           MPL v?2 0
epl-1           ECLIPSE PUBLIC licen[sc]e (?:version |v ?)?1(?: 0)?
epl-2           ECLIPSE PUBLIC licen[sc]e (?:version |v ?)?2(?: 0)?
bsd-0           (?:zero CLAUSE BSD|BSD zero CLAUSE)(?: licen[sc]e)?
bsd-2           (?:(?:2|two) CLAUSE BSD|BSD (?:2|two) CLAUSE)(?: licen[sc]e)?
bsd-3           (?:(?:3|three) CLAUSE BSD|BSD (?:3|three) CLAUSE)(?: licen[sc]e)?
bsd-4           (?:(?:4|four) CLAUSE BSD|BSD (?:4|four) CLAUSE)(?: licen[sc]e)?
bsd-2           SIMPLIFIED BSD licen[sc]e
bsd-3           (?:new|modified|revised) BSD licen[sc]e
bsd-4           (?:original|old) BSD licen[sc]e
mit-0           MIT no ATTRIBUTION(?: licen[sc]e)?
artistic-1      ARTISTIC licen[sc]e (?:version |v ?)?1(?: 0)?
artistic-2      ARTISTIC licen[sc]e (?:version |v ?)?2(?: 0)?
afl-3           ACADEMIC FREE licen[sc]e (?:version |v ?)?3(?: 0)?
osl-3           OPEN SOFTWARE licen[sc]e (?:version |v ?)?3(?: 0)?
ecl-2           EDUCATIONAL COMMUNITY licen[sc]e (?:version |v ?)?2(?: 0)?
elastic-2       ELASTIC licen[sc]e (?:version |v ?)?2(?: 0)?
ofl-1.1         (?:sil )?OPEN FONT licen[sc]e (?:version |v ?)?1 1
mulan-2         MULAN (?:psl|permissive software licen[sc]e) (?:version |v ?)?2
cc0             CC0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0             CREATIVE COMMONS (?:zero|public domain dedication)
cc-by           CC BY [1-4] [05]
cc-by           (?:under (?:an? |the )?CC BY|CC BY licen[sc]e)(?! (?:sa|nd|nc)(?![^ ]))
cc-by-sa        CC BY SA(?: [1-4] [05])?
cc-by-nd        CC BY ND(?: [1-4] [05])?
cc-by-nc        CC BY NC [1-4] [05]
cc-by-nc-sa     CC BY NC SA(?: [1-4] [05])?
cc-by-nc-nd     CC BY NC ND(?: [1-4] [05])?
cc-by           CREATIVE COMMONS (?:licen[sc]e )?ATTRIBUTION
cc-by-sa        (?:creative commons (?:licen[sc]e )?)?ATTRIBUTION share ?alike
cc-by-nd        (?:creative commons (?:licen[sc]e )?)?ATTRIBUTION no ?deriv(?:s|atives?)
cc-by-nc        (?:creative commons (?:licen[sc]e )?)?ATTRIBUTION non ?commercial
cc-by-nc-sa     (?:creative commons (?:licen[sc]e )?)?ATTRIBUTION non ?commercial share ?alike
cc-by-nc-nd     (?:creative commons (?:licen[sc]e )?)?ATTRIBUTION non ?commercial no ?deriv(?:s|atives?)
cc-by           CREATIVE COMMONS NAMENSNENNUNG
cc-by-sa        (?:creative commons )?NAMENSNENNUNG WEITERGABE unter gleichen bedingungen
cc-by-nd        (?:creative commons )?NAMENSNENNUNG keine ?bearbeitung(?:en)?
cc-by-nc        (?:creative commons )?NAMENSNENNUNG nicht ?kommerziell
cc-by-nc-sa     (?:creative commons )?NAMENSNENNUNG nicht ?kommerziell WEITERGABE
cc-by-nc-nd     (?:creative commons )?NAMENSNENNUNG nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-sa        (?:creative commons )?ATTRIBUTION PARTAGE dans les mêmes conditions
cc-by-nd        (?:creative commons )?ATTRIBUTION pas de MODIFICATION
cc-by-nc        (?:creative commons )?ATTRIBUTION pas d[ ’]utilisation COMMERCIALE
cc-by-nc-sa     (?:creative commons )?ATTRIBUTION pas d[ ’]utilisation COMMERCIALE PARTAGE
cc-by-nc-nd     (?:creative commons )?ATTRIBUTION pas d[ ’]utilisation COMMERCIALE pas de MODIFICATION
cc-by           CREATIVE COMMONS (?:atribución|reconocimiento)
cc-by-sa        CREATIVE COMMONS (?:atribución|reconocimiento) compartir ?igual
cc-by-nd        CREATIVE COMMONS (?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?
cc-by-nc        CREATIVE COMMONS (?:atribución|reconocimiento) no ?comercial
cc-by-nc-sa     CREATIVE COMMONS (?:atribución|reconocimiento) no ?comercial compartir ?igual
cc-by-nc-nd     CREATIVE COMMONS (?:atribución|reconocimiento) no ?comercial sin ?(?:obra ?)?derivadas?
"""

# Canonical licence URLs.
_URL_PATTERNS = r"""
mit             OPENSOURCE org licenses? MIT
mit             MIT LICENSE ORG
isc             OPENSOURCE org licenses? ISC
bsd-2           OPENSOURCE org licenses? BSD 2 clause
bsd-3           OPENSOURCE org licenses? BSD 3 clause
apache-2        APACHE org LICENSES license 2 0
gpl             GNU org (?:licenses|copyleft) GPL
gpl-2           GNU org LICENSES (?:old licenses )?GPL 2 0
gpl-3           GNU org LICENSES GPL 3 0
lgpl            GNU org (?:licenses|copyleft) LGPL
agpl            GNU org LICENSES AGPL
gfdl            GNU org (?:licenses|copyleft) FDL
mpl-2           MOZILLA org (?:en us )?MPL 2 0
epl-1           ECLIPSE org legal EPL v10
epl-2           ECLIPSE org legal EPL (?:v20|2 0)
boost-1         BOOST org LICENSE 1 0
unlicense       UNLICENSE ORG
ofl             (?:scripts )?SIL org OFL
cc-by           CREATIVECOMMONS org licenses by
cc-by-sa        CREATIVECOMMONS org licenses by SA
cc-by-nd        CREATIVECOMMONS org licenses by ND
cc-by-nc        CREATIVECOMMONS org licenses by NC
cc-by-nc-sa     CREATIVECOMMONS org licenses by NC SA
cc-by-nc-nd     CREATIVECOMMONS org licenses by NC ND
cc0             CREATIVECOMMONS org PUBLICDOMAIN zero
public-domain   CREATIVECOMMONS org PUBLICDOMAIN mark
odbl            OPENDATACOMMONS org licenses ODBL
odc-by          OPENDATACOMMONS org licenses BY
pddl            OPENDATACOMMONS org licenses PDDL
"""

# Licence names without a version.
_NAME_PATTERNS = r"""
mit             (?:released|licen[sc]ed|distributed|available|published) UNDER (?:the terms of )?(?:the |an )?MIT
mit             MIT (?:x11 |expat |style )?licen[sc]ed?
mit             licen[sc](?:e|ia) MIT
mit             UNTER der MIT LIZENZ
mit             EXPAT licen[sc]e
x11             X11 licen[sc]e
isc             ISC licen[sc]ed?
bsd             BSD (?:style )?licen[sc]ed?
bsd-2           FREEBSD licen[sc]e
apache          APACHE (?:software )?licen[sc]e
gpl             (?:gnu )?GENERAL PUBLIC licen[sc]e
gpl             (?:gnu|under(?: the)?) GPL
gpl             LICENCE PUBLIQUE générale gnu
lgpl            (?:gnu )?(?:lesser|library) GENERAL PUBLIC licen[sc]e
lgpl            (?:gnu|under(?: the)?) LGPL
agpl            (?:gnu )?AFFERO (?:general public licen[sc]e|gpl)
agpl            (?:gnu|under(?: the)?) AGPL
gfdl            (?:gnu )?FREE DOCUMENTATION licen[sc]e
gfdl            (?:gnu|under(?: the)?) GFDL
mpl             MOZILLA PUBLIC licen[sc]e
epl             ECLIPSE PUBLIC licen[sc]e
bsd-3           ECLIPSE DISTRIBUTION licen[sc]e
cddl            common DEVELOPMENT and DISTRIBUTION licen[sc]e
cpl             COMMON PUBLIC licen[sc]e
cpal            COMMON public ATTRIBUTION licen[sc]e
eupl            EUROPEAN UNION public licen[sc]e
eupl            UNDER the EUPL
cecill          (?:CECILL(?: [bc])? licen[sc]e|licence CECILL)
boost-1         BOOST SOFTWARE licen[sc]e
zlib            ZLIB (?:libpng )?licen[sc]e
unlicense       THE UNLICENSE
wtfpl           WTFPL
beerware        (?:the )?BEER WARE licen[sc]e
artistic        (?:perl|under the) ARTISTIC licen[sc]e
psf             PYTHON software FOUNDATION licen[sc]e
php             (?:under|of) the PHP licen[sc]e
ruby            UNDER the RUBY licen[sc]e
postgresql      POSTGRESQL licen[sc]e
openssl         OPENSSL licen[sc]e
ncsa            (?:university of illinois )?NCSA open SOURCE licen[sc]e
ms-pl           MICROSOFT PUBLIC licen[sc]e
ms-rl           MICROSOFT RECIPROCAL licen[sc]e
apsl            APPLE public SOURCE licen[sc]e
upl             UNIVERSAL PERMISSIVE licen[sc]e
lppl            LATEX PROJECT public licen[sc]e
zpl             ZOPE PUBLIC licen[sc]e
w3c             W3C (?:software|document)(?: and document| notice and)? licen[sc]e
unicode         UNICODE (?:inc )?licen[sc]e (?:agreement|v3)
blue-oak        blue OAK MODEL licen[sc]e
ofl             (?:sil )?OPEN FONT licen[sc]e
odbl            OPEN DATABASE licen[sc]e
odbl            ODBL
odc-by          open DATA COMMONS ATTRIBUTION licen[sc]e
pddl            public DOMAIN DEDICATION and licen[sc]e
cdla            COMMUNITY DATA licen[sc]e agreement
ogl             OPEN GOVERNMENT licen[sc]e
etalab          LICENCE OUVERTE
dl-de           DATENLIZENZ DEUTSCHLAND
free-art        (?:free ART licen[sc]e|licence ART libre)
opl             OPEN PUBLICATION licen[sc]e
open-game       OPEN GAME licen[sc]e
sspl            SERVER SIDE public licen[sc]e
busl-1.1        BUSINESS SOURCE licen[sc]e
commons-clause  COMMONS CLAUSE(?: licen[sc]e condition)?
polyform-nc     POLYFORM NONCOMMERCIAL
hippocratic     HIPPOCRATIC licen[sc]e
openrail        (?:creativeml |bigscience )?OPENRAIL
openrail        RESPONSIBLE AI licen[sc]e
"""

# Rights statements that do not name a specific licence.
_STATEMENT_PATTERNS = r"""
creative-commons     CREATIVE COMMONS (?:licen[sc]ed?|lizenz)
creative-commons     licen(?:ce|cia) CREATIVE COMMONS
public-domain        (?:released|placed|dedicated|put) (?:in|into|to) the PUBLIC DOMAIN
public-domain        (?:is|are) in the PUBLIC DOMAIN
public-domain        dans le DOMAINE PUBLIC
public-domain        (?:ist|sind) GEMEINFREI
public-domain        (?:es de|en el) DOMINIO público
all-rights-reserved  all RIGHTS RESERVED
all-rights-reserved  alle RECHTE VORBEHALTEN
all-rights-reserved  TOUS DROITS r[ée]serv[ée]s
all-rights-reserved  todos los DERECHOS RESERVADOS
all-rights-reserved  todos os DIREITOS RESERVADOS
all-rights-reserved  tutti i DIRITTI (?:sono )?RISERVATI
all-rights-reserved  alle RECHTEN VOORBEHOUDEN
proprietary          (?:PROPRIETARY and CONFIDENTIAL|CONFIDENTIAL and PROPRIETARY)
proprietary          may not be (?:reproduced|copied|redistributed)(?: [^ ]+){0,12} WITHOUT(?: [^ ]+){0,4} PERMISSION
proprietary          end USER licen[sc]e AGREEMENT
non-commercial       for (?:personal (?:and |or )?)?non ?commercial USE ONLY
non-commercial       COMMERCIAL USE is (?:strictly )?(?:prohibited|forbidden|not permitted|not allowed)
research-only        for (?:academic )?RESEARCH (?:purposes|use) ONLY
no-ai-training       (?:may|must|shall) not be USED (?:to train|for training) (?:ai|artificial intelligence|machine learning)
no-ai-training       text and DATA MINING (?:rights )?(?:is |are )?(?:reserved|prohibited)
"""

RULES = (
    *_parse_rule_tier(_PINNED_PATTERNS, priority=0, confidence=0.8, pinned=True),
    *_parse_rule_tier(_NEGATIVE_PATTERNS, priority=70, confidence=0.0),
    *_parse_rule_tier(_TAG_PATTERNS, priority=60, confidence=1.0),
    *_parse_rule_tier(_LICENSE_TEXT_PATTERNS, priority=50, confidence=0.95),
    *_parse_rule_tier(_VERSION_PATTERNS, priority=40, confidence=0.9),
    *_parse_rule_tier(_URL_PATTERNS, priority=30, confidence=0.85),
    *_parse_rule_tier(_NAME_PATTERNS, priority=20, confidence=0.7),
    *_parse_rule_tier(_STATEMENT_PATTERNS, priority=10, confidence=0.5),
)
