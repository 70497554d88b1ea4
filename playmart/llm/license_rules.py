"""Signature rules for licence detection.

Patterns match whole words of the normalised text, which is lower-cased with each run of whitespace or punctuation
replaced by one space, so "Apache-2.0" becomes "apache 2 0". Each line defines a label, keywords and a pattern.
Keywords act as a prefilter: "+" separates required groups and "," separates alternatives within a group, and the
pattern is evaluated only if the text contains a keyword from every group. Within a section, earlier rules win ties.
If a pattern ends in a group named "own", the prefix before that group must match but is excluded from the detected
span.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    label: str
    keywords: tuple[frozenset[str], ...]
    pattern: str
    priority: int
    confidence: float


# Macros expanded in the keyword and pattern fields of the rule tables.
_KEYWORD_MACROS = {
    "LIC": "license,licence,licensed,licenced",
    "CC": "cc,creative",
    "©YEAR": ",".join(f"©{year}" for year in range(1900, 2100)),
}
_PATTERN_MACROS = {
    "LIC": "licen[cs]e",
    "VER": "(?:version |v ?)?",
    "UNDER": "(?:licen[cs]ed|released|distributed|published|available) under (?:the )?(?:terms of the )?",
    "CCBY": "(?:cc by|creative commons attribution)",
    "NONC": "(?:nc|non ?commercial)",
    "NODER": "(?:nd|no ?deriv(?:ative)?s|no derivative works)",
    "ALIKE": "(?:sa|share ?alike)",
    "YEAR": "(?:19|20)[0-9]{2}",
}

# SPDX identifiers and licence URLs.
_SPDX_IDENTIFIER_RULES = """
agpl            spdx                spdx LIC identifier agpl [13] 0(?: only| or later)?
lgpl            spdx                spdx LIC identifier lgpl [23] [01](?: only| or later)?
gpl-2.0         spdx                spdx LIC identifier gpl 2 0(?: only| or later)?
gpl-3.0         spdx                spdx LIC identifier gpl 3 0(?: only| or later)?
apache-2.0      spdx                spdx LIC identifier apache 2 0
mit             spdx                spdx LIC identifier mit
mit-0           spdx                spdx LIC identifier mit 0
bsd-2-clause    spdx                spdx LIC identifier bsd 2 clause
bsd-3-clause    spdx                spdx LIC identifier bsd 3 clause
mpl-2.0         spdx                spdx LIC identifier mpl 2 0
epl             spdx                spdx LIC identifier epl [12] 0
isc             spdx                spdx LIC identifier isc
zlib            spdx                spdx LIC identifier zlib
unlicense       spdx                spdx LIC identifier unlicense
cc0             spdx                spdx LIC identifier cc0 1 0
boost           spdx                spdx LIC identifier bsl 1 0
cc-by-nc-nd     creativecommons     creativecommons org licenses by nc nd
cc-by-nc-sa     creativecommons     creativecommons org licenses by nc sa
cc-by-nc        creativecommons     creativecommons org licenses by nc
cc-by-nd        creativecommons     creativecommons org licenses by nd
cc-by-sa        creativecommons     creativecommons org licenses by sa
cc-by           creativecommons     creativecommons org licenses by
cc0             creativecommons     creativecommons org publicdomain zero
public-domain   creativecommons     creativecommons org publicdomain mark
apache-2.0      apache+licenses     apache org licenses license 2 0
agpl            gnu+licenses        gnu org licenses agpl
lgpl            gnu+licenses        gnu org licenses lgpl
gpl             gnu+licenses        gnu org licenses gpl
gfdl            gnu+fdl             gnu org (?:licenses|copyleft) fdl
mit             opensource          opensource org licenses? mit
bsd-3-clause    opensource          opensource org licenses? bsd 3 clause
bsd-2-clause    opensource          opensource org licenses? bsd 2 clause
mpl-2.0         mozilla+mpl         mozilla org mpl 2 0
epl             eclipse+legal       eclipse org legal epl
odbl            opendatacommons     opendatacommons org licenses odbl
odc-by          opendatacommons     opendatacommons org licenses by
pddl            opendatacommons     opendatacommons org licenses pddl
unlicense       unlicense           unlicense org
boost           boost+license       boost org license 1 0 txt
ofl             sil+ofl             scripts sil org ofl
ogl             nationalarchives    nationalarchives gov uk doc open government licence
"""

# Clauses unique to a single licence text.
_CLAUSE_RULES = """
mit             hereby+charge       permission is hereby granted free of charge to any person obtaining a copy
mit             substantial         permission notice shall be included in all copies or substantial portions
isc             hereby+fee          distribute this software for any purpose with or without fee is hereby granted
bsd             redistribution      redistribution and use in source and binary forms with or without modification
bsd-3-clause    endorse+promote     may be used to endorse or promote products derived from this software
bsd-4-clause    advertising         all advertising materials mentioning features or use of this software
apache-2.0      compliance          you may not use this file except in compliance with the LIC
apache-2.0      asf+apache          licensed to the apache software foundation asf under one or more
mpl-2.0         mozilla+subject     this source code form is subject to the terms of the mozilla public LIC
zlib            misrepresented      the origin of this software must not be misrepresented
unlicense       unencumbered        free and unencumbered software released into the public domain
boost           organization        to any person or organization obtaining a copy of the software
gfdl            invariant           with no invariant sections no front cover texts
cc0             waived              has waived all copyright and related or neighbou?ring rights
beerware        beer+return         you can buy me a beer in return
json            evil+software       the software shall be used for good not evil
ofl             font+bundled        font software may be bundled redistributed and or sold with any software
postgresql      fee+agreement       for any purpose without fee and without a written agreement is hereby granted
epl             accompanying        the accompanying materials are made available under the terms of the eclipse
cddl            cddl+header         cddl header (?:start|end)
"""

# Licences named with their version or variant.
_VARIANT_RULES = """
cc-by-nc-nd     CC                  CCBY NONC NODER
cc-by-nc-sa     CC                  CCBY NONC ALIKE
cc-by-nc        CC                  CCBY NONC
cc-by-nd        CC                  CCBY NODER
cc-by-sa        CC                  CCBY ALIKE
cc-by-nc-nd     namensnennung       namensnennung nicht ?kommerziell keine bearbeitung(?:en)?
cc-by-nc        namensnennung       namensnennung nicht ?kommerziell
cc-by-sa        namensnennung       namensnennung weitergabe unter gleichen bedingungen
cc-by-nd        namensnennung       namensnennung keine bearbeitung(?:en)?
cc-by-nc        attribution+pas     attribution pas d utilisation commerciale
cc-by-sa        attribution+partage attribution partage dans les mêmes conditions
cc-by-nd        attribution+pas     attribution pas de modification
cc-by-nc        atribución,reconocimiento   (?:atribución|reconocimiento) no ?comercial
cc-by-sa        atribución,reconocimiento   (?:atribución|reconocimiento) compartir ?igual
cc-by-nd        atribución,reconocimiento   (?:atribución|reconocimiento) sin ?(?:obra ?derivada|derivadas)
cc0             cc0                 cc0(?: 1 0)?(?: universal)?
cc0             CC+zero             (?:cc|creative commons) zero
agpl            affero              (?:gnu )?affero (?:general public LIC|gpl)(?: VER[13])?
lgpl            lesser,library      (?:gnu )?(?:lesser|library) general public LIC(?: VER[23](?: [01])?)?
gpl-3.0         general+public      (?:gnu )?general public LIC VER3
gpl-2.0         general+public      (?:gnu )?general public LIC VER2
gpl-1.0         general+public      (?:gnu )?general public LIC (?:version |v ?)1
gpl-3.0         foundation+either   general public LIC as published by the free software foundation either version 3
gpl-2.0         foundation+either   general public LIC as published by the free software foundation either version 2
gpl-3.0         gpl,gplv3           gpl(?: VER|v)3
gpl-2.0         gpl,gplv2           gpl(?: VER|v)2
agpl            agpl,agplv3         agpl(?: VER|v)3
lgpl            lgpl,lgplv2,lgplv3  lgpl(?: VER|v)[23]
apache-2.0      apache              apache (?:software )?LIC VER2(?: 0)?
apache-2.0      apache+LIC          apache VER2(?: 0)? LIC
apache-1.1      apache              apache (?:software )?LIC VER1 1
mpl-2.0         mozilla,mpl         (?:mozilla public LIC|mpl) VER2 0
mpl-1.1         mozilla,mpl         (?:mozilla public LIC|mpl) VER1 1
epl             eclipse             eclipse public LIC VER[12] 0
bsd-4-clause    bsd                 (?:4|four) clause bsd|bsd (?:4|four) clause|original bsd LIC
bsd-3-clause    bsd                 (?:3|three) clause bsd|bsd (?:3|three) clause|(?:new|modified|revised) bsd LIC
bsd-2-clause    bsd                 (?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd LIC
0bsd            bsd,0bsd            0bsd|(?:0|zero) clause bsd|bsd zero clause
mit-0           attribution+mit     mit no attribution
artistic-2.0    artistic            artistic LIC VER2 0
cecill-b        cecill              cecill b
cecill-c        cecill              cecill c
cdla-permissive cdla,permissive     (?:cdla|community data LIC agreement) permissive
cdla-sharing    cdla,sharing        (?:cdla|community data LIC agreement) sharing
polyform-nc     polyform            polyform non ?commercial
polyform-shield polyform            polyform shield
dl-de-by        datenlizenz         datenlizenz deutschland (?:– )?namensnennung
dl-de-zero      datenlizenz         datenlizenz deutschland (?:– )?zero
"""

# Licences named without a version.
_NAME_RULES = """
cc-by           CC                  CCBY
cc-by           creative+namensnennung  creative commons namensnennung
gpl             general+public      (?:gnu )?general public LIC
gpl             gpl                 gnu gpl|gpl licen[cs]ed?|UNDERgpl
gpl             publique+gnu        licence publique générale (?:de )?gnu
gpl             pública+gnu         licencia pública general (?:de )?gnu
agpl            agpl                agpl
lgpl            lgpl                lgpl
gfdl            documentation+free  (?:gnu )?free documentation LIC
gfdl            gfdl                gfdl
mit             mit+LIC             mit (?:expat |x11 |style )?licen[cs]ed?
mit             mit+under           UNDERmit
mit             mit+licence,licencia    licen(?:ce|cia) mit
mit             expat+LIC           expat LIC
apache          apache+LIC          apache (?:software )?licen[cs]ed?
bsd             bsd+LIC             bsd (?:style )?licen[cs]ed?
isc             isc+LIC             isc LIC
mpl             mozilla+LIC         mozilla public LIC
epl             eclipse+LIC         eclipse public LIC
edl             eclipse+LIC         eclipse distribution LIC
cpl             common+LIC          common public LIC
cpal            common+LIC          common public attribution LIC
cddl            common+LIC          common development and distribution LIC
eupl            european,eupl       european union public LIC|eupl
cecill          cecill              cecill
osl             software+LIC        open software LIC
afl             academic+LIC        academic free LIC
ecl             educational+LIC     educational community LIC
ms-pl           microsoft+LIC       microsoft public LIC
ms-rl           microsoft+LIC       microsoft reciprocal LIC
apsl            apple+LIC           apple public source LIC
ipl             ibm+LIC             ibm public LIC
spl             sun+LIC             sun public LIC
npl             netscape+LIC        netscape public LIC
qpl             q+LIC               q public LIC
lppl            latex+LIC           latex project public LIC
lpl             lucent+LIC          lucent public LIC
rpl             reciprocal+LIC      reciprocal public LIC
upl             universal+LIC       universal permissive LIC
nosa            nasa+agreement      nasa open source agreement
ncsa            ncsa+LIC            ncsa open source LIC
artistic        artistic+LIC        artistic LIC
artistic        perl+terms          under the same terms as perl itself
boost           boost+LIC           boost software LIC
zlib            zlib+LIC            zlib (?:libpng )?LIC
psf             python,psf+LIC      (?:python software foundation|psf) LIC
php             php+LIC             php LIC
ruby            ruby+LIC            ruby LIC
postgresql      postgresql+LIC      postgresql LIC
openssl         openssl+LIC         openssl LIC
openldap        openldap+LIC        openldap public LIC
sleepycat       sleepycat           sleepycat LIC
vim             vim+LIC             vim LIC
zpl             zope+LIC            zope public LIC
w3c             w3c+LIC             w3c (?:software |document )?(?:notice and )?LIC
unicode         unicode+LIC         unicode (?:data files and software )?LIC
ftl             freetype+LIC        freetype (?:project )?LIC
mulan           mulan               mulan (?:permissive software LIC|psl)
blue-oak        oak+LIC             blue oak model LIC
unlicense       unlicense           the unlicense
wtfpl           wtfpl               wtfpl
beerware        beer,beerware+LIC   beer ?ware LIC
ofl             font+LIC            (?:sil )?open font LIC
ufl             ubuntu+LIC          ubuntu font LIC
odbl            database,odbl       open database LIC|odbl
odc-by          commons+data        open data commons attribution LIC
pddl            dedication+LIC      public domain dedication and LIC
ogl             government+LIC      open government LIC
open-parliament parliament+LIC      open parliament LIC
etalab          ouverte,etalab      licence ouverte|etalab 2 0
nlod            norwegian+LIC       norwegian LIC for open government data
free-art        art+LIC             free art LIC|licence art libre
opl             publication+LIC     open publication LIC
open-game       game,gaming+LIC     open gam(?:e|ing) LIC
cern-ohl        cern+LIC            cern open hardware LIC
solderpad       solderpad           solderpad (?:hardware )?LIC
sspl            server,sspl         server side public LIC|sspl
busl            business+LIC        business source LIC
elastic         elastic+LIC         elastic LIC
fsl             functional+LIC      functional source LIC
commons-clause  commons+clause      commons clause
hippocratic     hippocratic+LIC     hippocratic LIC
prosperity      prosperity+LIC      prosperity public LIC
openrail        openrail,rail       openrail|open rail [ms]
c-uda           computational       computational use of data agreement
"""

# Statements that grant, reserve or limit rights without naming a licence.
_STATEMENT_RULES = """
reserved        rights+reserved     all rights (?:are )?reserved
reserved        vorbehalten         alle rechte vorbehalten
reserved        réservés            tous droits réservés
reserved        reservados          todos los derechos reservados
reserved        reservados          todos os direitos reservados
reserved        riservati           tutti i diritti (?:sono )?riservati
reserved        voorbehouden        alle rechten voorbehouden
reserved        zastrzeżone         wszelkie prawa zastrzeżone
reserved        förbehållna         alla rättigheter förbehållna
some-reserved   rights+reserved     some rights reserved
public-domain   rights+reserved     no rights reserved
public-domain   public+domain       (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain   public+domain       this (?:work|file|text|image) is in the public domain
public-domain   gemeinfrei          (?:ist|sind) gemeinfrei
public-domain   domaine+public      dans le domaine public
public-domain   dominio+público     (?:de|en el) dominio público
public-domain   government+work     work of the (?:united states|u s) (?:federal )?government
no-copying      reproduced          (?:may|must|shall) not be (?:copied or )?reproduced
no-copying      part+reproduced     no part of this [a-z]+ may be reproduced
no-copying      prohibited          unauthori[sz]ed (?:copying|reproduction|distribution)(?: [a-z]+){0,8} prohibited
no-copying      redistributed       may not be published broadcast rewritten or redistributed
no-copying      nachdruck           nachdruck (?:verboten|nur mit genehmigung)
no-copying      interdite           reproduction (?:est )?interdite
no-copying      prohibida           prohibida (?:la|su) reproducción
proprietary     proprietary         proprietary and confidential|confidential and proprietary
proprietary     agreement+LIC       end user LIC agreement
non-commercial  only+use            for (?:personal |private )?(?:and )?non ?commercial use only
non-commercial  only+use            for (?:personal|research|educational|academic) use only
non-commercial  commercial+use      not for commercial use|commercial use is (?:prohibited|not permitted)
no-training     training,train      (?:may|must) not be used (?:for training|to train) (?:ai|machine learning|language)
no-training     mining+reserved     (?:rights for )?text and data mining(?: [a-z]+){0,8} (?:are|is) reserved
"""

# Generic notices, reported only when no more specific detection overlaps them.
_NOTICE_RULES = """
copyright       copyright           copyright (?:c |© ?)?YEAR
copyright       ©,©YEAR             © ?YEAR
copyright       crown+copyright     crown copyright
copyright       urheberrechtlich    urheberrechtlich geschützt
copyright       auteur+droit        protégée?s? par le droit d auteur
creative-commons creative+commons   creative commons
copyleft        copyleft            copyleft
"""


def parse_rules(table: str, priority: int, confidence: float) -> list[LicenseRule]:
    """Parse a rule table in the format described in the module docstring."""
    rules = []
    for label, keywords, pattern in (
        line.split(maxsplit=2) for line in table.strip().splitlines()
    ):
        groups = [
            frozenset(_expand_macros(group, _KEYWORD_MACROS).split(","))
            for group in keywords.split("+")
        ]
        rules.append(
            LicenseRule(
                label,
                tuple(groups),
                _expand_macros(pattern, _PATTERN_MACROS),
                priority,
                confidence,
            )
        )
    return rules


def _expand_macros(text: str, macros: dict[str, str]) -> str:
    for name, expansion in macros.items():
        text = text.replace(name, expansion)
    return text


def _add_spdx_operand_rules(rules: list[LicenseRule]) -> list[LicenseRule]:
    """Return ``rules`` plus a rule per SPDX identifier that matches it as a later operand, as in "MIT OR ISC"."""
    tag = _expand_macros("spdx LIC identifier ", _PATTERN_MACROS)
    id_patterns = {
        rule: rule.pattern.removeprefix(tag)
        for rule in rules
        if rule.pattern.startswith(tag)
    }
    exception = "(?: with [a-z]+ (?:exception|syscall note)(?: [0-9] [0-9])?)?"
    prefix = f"{tag}(?:(?:{'|'.join(id_patterns.values())}){exception} (?:or|and) )+"
    return rules + [
        rule._replace(pattern=f"{prefix}(?P<own>{id_pattern})")
        for rule, id_pattern in id_patterns.items()
    ]


RULES = (
    *_add_spdx_operand_rules(
        parse_rules(_SPDX_IDENTIFIER_RULES, priority=60, confidence=0.99)
    ),
    *parse_rules(_VARIANT_RULES, priority=50, confidence=0.95),
    *parse_rules(_CLAUSE_RULES, priority=40, confidence=0.9),
    *parse_rules(_NAME_RULES, priority=30, confidence=0.85),
    *parse_rules(_STATEMENT_RULES, priority=20, confidence=0.7),
    *parse_rules(_NOTICE_RULES, priority=10, confidence=0.4),
)
