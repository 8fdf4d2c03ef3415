"""Signatures of software, content, data and model licenses, labelled with lower-case SPDX identifiers where one exists.

Patterns match normalized text (lower case, single spaces, no ASCII punctuation), so 'CC BY-SA 4.0' becomes
'cc by sa 4 0'. Matches start and end at word boundaries and must contain one of the rule's keywords as a whole word.
"""

from __future__ import annotations

from typing import NamedTuple

HINT, FAMILY, VARIANT, WORDING = 1, 2, 3, 4
# Detection confidence by priority, from a generic hint up to verbatim license text.
CONFIDENCE = {HINT: 0.4, FAMILY: 0.7, VARIANT: 0.9, WORDING: 1.0}


class LicenseSignature(NamedTuple):
    """A rule mapping a Java regex to a license label. It runs only on texts containing one of its keywords."""

    priority: int
    label: str
    keywords: tuple[str, ...]
    pattern: str


def parse_signatures(priority: int, table: str) -> tuple[LicenseSignature, ...]:
    """Parse one signature per line: a label, comma-separated keywords and a pattern.

    In patterns, the ``LICENSE`` placeholder matches both spellings and ``V`` matches an optional version prefix.
    """
    rows = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return tuple(
        LicenseSignature(
            priority, label, tuple(keywords.split(",")), _expand_placeholders(pattern)
        )
        for label, keywords, pattern in rows
    )


def _expand_placeholders(pattern: str) -> str:
    return pattern.replace("LICENSE", "licen[cs]e").replace(
        "V", "(?:version |ver |v ?)?"
    )


_LICENSE_TEXT_RULES = r"""
mit              hereby          permission is hereby granted free of charge to any person obtaining a copy of this
mit              substantial     notice shall be included in all copies or substantial portions of the software
isc              hereby          distribute this software for any purpose with or without fee is hereby granted provided
0bsd             hereby          for any purpose with or without fee is hereby granted the software is provided
bsd              redistribution  redistribution and use in source and binary forms with or without modification
bsd-3-clause     endorse         (?:may|shall) (?:not )?be used to endorse or promote products derived from this
bsd-4-clause     advertising     all advertising materials mentioning features or use of this software must display
apache-2.0       asf             licensed to the apache software foundation asf under one or more contributor
apache-2.0       reproduction    terms and conditions for use reproduction and distribution
apache-1.1       apache          this product includes software developed by the apache software foundation
gpl              copyleft        is a free copyleft LICENSE for software and other kinds of works(?! specifically)
agpl             cooperation     designed to ensure cooperation with the community in the case of network server
lgpl             supplemented    supplemented by the additional permissions listed below
gfdl             invariant       with (?:no|the) invariant sections (?:no front cover texts|being)
mpl-2.0          mpl             if a copy of the mpl was not distributed with this file
mpl-2.0          secondary       this source code form is incompatible with secondary LICENSEs
epl              accompanying    program and the accompanying materials are made available under the terms(?= of the ec)
cddl             cddl            include this cddl header in each file
bsl-1.0          organization    hereby granted free of charge to any person or organization obtaining a copy
zlib             misrepresented  the origin of this software must not be misrepresented
unlicense        unencumbered    this is free and unencumbered software released into the public domain
cc0-1.0          waived          has waived all copyright and related or neighbou?ring rights
cc-pdm           identified      identified as being free of known restrictions under copyright law
ofl              font            free of charge to any person obtaining a copy of the font software
postgresql       agreement       for any purpose without fee and without a written agreement is hereby granted
hpnd             hereby          its documentation for any purpose and without fee is hereby granted
json             evil            the software shall be used for good not evil
beerware         beer            you can buy me a beer in return
fsfap            royalty         are permitted in any medium without royalty provided the copyright notice
fsful            unlimited       gives unlimited permission to copy (?:and or )?distribute
psf-2.0          psf             this LICENSE agreement is between the python software foundation psf
openssl          openssl         this product includes software developed by the openssl project
artistic         semblance       maintains some semblance of artistic control
ms-pl            governs         this LICENSE governs use of the accompanying software
blessing         blessing        in place of a legal notice here is a blessing
cc-by            unrestricted    permits unrestricted use distribution and reproduction in any medium
cc-by-nc         permits         permits (?:unrestricted |any )?non ?commercial (?:re )?use distribution and
ogl-uk           sector          contains public sector information licensed under
proprietary      unauthorized    unauthorized copying of this file via any medium is strictly prohibited
proprietary      reproduced      no part of this (?:book|publication|document|work|site|website) may be reproduced
proprietary      rewritten       may not be published broadcast rewritten or redistributed
"""

_VARIANT_RULES = r"""
gpl-1.0          general         (?:gnu )?general public LICENSE (?:gpl )?V1(?: 0)?
gpl-2.0          general         (?:gnu )?general public LICENSE (?:gpl )?V2(?: 0)?
gpl-3.0          general         (?:gnu )?general public LICENSE (?:gpl )?V3(?: 0)?
gpl-2.0          foundation      gnu general public LICENSE as published by the free software foundation (?:either )?V2
gpl-3.0          foundation      gnu general public LICENSE as published by the free software foundation (?:either )?V3
gpl-2.0          gpl,gpl2,gplv2  (?:gnu )?gpl(?:v?| V)2(?: 0)?(?: only| or later)?
gpl-3.0          gpl,gpl3,gplv3  (?:gnu )?gpl(?:v?| V)3(?: 0)?(?: only| or later)?
lgpl-2.0         library         (?:gnu )?library general public LICENSE (?:lgpl )?V2(?: 0)?
lgpl-2.1         lesser          (?:gnu )?lesser general public LICENSE (?:lgpl )?V2(?: [01])?
lgpl-3.0         lesser          (?:gnu )?lesser general public LICENSE (?:lgpl )?V3(?: 0)?
lgpl-2.1         lesser          lesser general public LICENSE as published by (?:\S+ ){4,5}version 2 1
lgpl-3.0         lesser          lesser general public LICENSE as published by (?:\S+ ){4,5}version 3
lgpl-2.0         lgpl,lgplv2     (?:gnu )?lgpl(?:v| V)2(?: 0)?
lgpl-2.1         lgpl,lgplv2     (?:gnu )?lgpl(?:v| V)2 1(?: only| or later)?
lgpl-3.0         lgpl,lgplv3     (?:gnu )?lgpl(?:v| V)3(?: 0)?(?: only| or later)?
agpl-1.0         affero          affero general public LICENSE V1(?: 0)?
agpl-3.0         affero          (?:gnu )?affero (?:general public LICENSE|gpl) (?:agpl )?V3(?: 0)?(?: only| or later)?
agpl-3.0         affero          affero general public LICENSE as published by (?:\S+ ){4,5}version 3
agpl-3.0         agpl,agplv3     (?:gnu )?agpl(?:v| V)3(?: 0)?(?: only| or later)?
gfdl-1.1         gnu,gfdl        (?:gnu free documentation LICENSE|gfdl) V1 1
gfdl-1.2         gnu,gfdl        (?:gnu free documentation LICENSE|gfdl) V1 2
gfdl-1.3         gnu,gfdl        (?:gnu free documentation LICENSE|gfdl) V1 3
apache-1.0       apache          apache (?:software )?LICENSE V1 0
apache-1.1       apache          apache (?:software )?LICENSE V1 1
apache-2.0       apache          apache (?:software )?LICENSE V2(?: 0)?
apache-2.0       apache          apache V2(?: 0)? LICENSEd?
apache-2.0       apache          (?:LICENSE|identifier|licensed under(?: the)?) apache V2(?: 0)?
apache-2.0       apache          apache org licenses license 2 0
bsd-2-clause     bsd             bsd (?:2|two) clause|(?:2|two) clause bsd
bsd-2-clause     bsd,freebsd     (?:simplified bsd|freebsd) LICENSE
bsd-3-clause     bsd             bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-3-clause     bsd             (?:new|modified|revised) bsd LICENSE
bsd-4-clause     bsd             bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd LICENSE
bsd-3-clause-clear  bsd          bsd 3 clause clear|clear bsd LICENSE
0bsd             0bsd,bsd        0bsd|bsd zero clause|zero clause bsd
mit              mit             spdx license identifier mit(?! 0)
mit              mit             opensource org licenses? mit
mit-0            mit             mit no attribution|mit 0 LICENSE|identifier mit 0
mpl-1.0          mozilla,mpl     (?:mozilla public LICENSE|mpl) V1 0
mpl-1.1          mozilla,mpl     (?:mozilla public LICENSE|mpl) V1 1
mpl-2.0          mozilla,mpl     (?:mozilla public LICENSE|mpl) V2(?: 0)?
epl-1.0          eclipse,epl     (?:eclipse public LICENSE|epl) V1 ?0
epl-2.0          eclipse,epl     (?:eclipse public LICENSE|epl) V2 0
cpl-1.0          common,cpl      (?:common public LICENSE|cpl) V1 0
cddl-1.0         development,cddl  (?:common development and distribution LICENSE|cddl) V1 0
cddl-1.1         development,cddl  (?:common development and distribution LICENSE|cddl) V1 1
eupl-1.1         european,eupl   (?:european union public LICENSE|eupl) V1 1
eupl-1.2         european,eupl   (?:european union public LICENSE|eupl) V1 2
artistic-1.0     artistic        artistic (?:LICENSE )?V1 0
artistic-2.0     artistic        artistic (?:LICENSE )?V2 0
afl-2.1          academic,afl    (?:academic free LICENSE|afl) V2 1
afl-3.0          academic,afl    (?:academic free LICENSE|afl) V3 0
osl-2.1          software,osl    (?:open software LICENSE|osl) V2 1
osl-3.0          software,osl    (?:open software LICENSE|osl) V3 0
ecl-2.0          educational,ecl  (?:educational community LICENSE|ecl) V2 0
apsl-2.0         apple,apsl      (?:apple public source LICENSE|apsl) V2 0
bsl-1.0          boost,bsl       boost software LICENSE(?: V1 0)?|bsl 1 0
busl-1.1         business,busl   (?:business source LICENSE|busl) V1 1
sspl-1.0         server,sspl     (?:server side public LICENSE|sspl) V1(?: 0)?
elastic-2.0      elastic,elv2    elastic LICENSE V2(?: 0)?|elv2
upl-1.0          permissive,upl  universal permissive LICENSE|upl V1 0
lppl-1.3         latex,lppl      (?:latex project public LICENSE|lppl) (?:either )?V1 3[abc]?
ofl-1.1          font,ofl        (?:open font LICENSE|ofl) V1 1
psf-2.0          python,psf      (?:python software foundation LICENSE|psf) V2(?: 0)?
php-3.01         php             php LICENSE V3 01|version 3 01 of the php LICENSE
zpl-2.1          zope,zpl        (?:zope public LICENSE|zpl) V2 1
cecill-2.1       cecill          cecill (?:free software )?(?:LICENSE )?(?:agreement )?V2 1
cecill-b         cecill          cecill b
cecill-c         cecill          cecill c
mulanpsl-2.0     mulan,mulanpsl  (?:mulan ?psl|mulan permissive software LICENSE) V2
blueoak-1.0.0    oak,blueoak     blue oak model LICENSE|blueoak 1 0 0
polyform-noncommercial  polyform  polyform non ?commercial
polyform-shield  polyform        polyform shield
polyform-small-business  polyform  polyform small business
cc0-1.0          cc0,zero        cc0(?: 1 0)?|(?:cc|creative commons) zero
cc0-1.0          creativecommons  creativecommons org publicdomain zero
cc-pdm           mark            public domain mark|creativecommons org publicdomain mark
cc-by            creativecommons  creativecommons org licenses by [1-4] [05]
cc-by            commons         creative commons attribution (?:LICENSE )?V[1-4] [05]
cc-by            cc              cc by V[1-4] [05]
cc-by-sa         cc,creativecommons  (?:cc|creativecommons org licenses) by sa
cc-by-nd         cc,creativecommons  (?:cc|creativecommons org licenses) by nd
cc-by-nc         cc,creativecommons  (?:cc|creativecommons org licenses) by nc
cc-by-nc-sa      cc,creativecommons  (?:cc|creativecommons org licenses) by nc sa
cc-by-nc-nd      cc,creativecommons  (?:cc|creativecommons org licenses) by (?:nc nd|nd nc)
cc-by-sa         attribution     attribution share ?alike
cc-by-nd         attribution     attribution no ?deriv(?:s|atives|ative works)
cc-by-nc         attribution     attribution non ?commercial
cc-by-nc-sa      attribution     attribution non ?commercial share ?alike
cc-by-nc-nd      attribution     attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-sa         namensnennung   namensnennung weitergabe unter gleichen bedingungen
cc-by-nd         namensnennung   namensnennung keine ?bearbeitung(?:en)?
cc-by-nc         namensnennung   namensnennung nicht ?kommerziell
cc-by-nc-sa      namensnennung   namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc-nd      namensnennung   namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-sa         partage         (?:attribution|paternité) partage (?:dans les mêmes conditions|à l.identique)
cc-by-nd         modification    (?:attribution|paternité) pas de modification
cc-by-nc         commerciale     (?:attribution|paternité) pas d.utilisation commerciale
cc-by-nc-sa      commerciale     (?:attribution|paternité) pas d.utilisation commerciale partage
cc-by-nc-nd      commerciale     (?:attribution|paternité) pas d.utilisation commerciale pas de modification
cc-by-sa         atribución,reconocimiento  (?:atribución|reconocimiento) compartir ?igual
cc-by-nd         atribución,reconocimiento  (?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?
cc-by-nc         atribución,reconocimiento  (?:atribución|reconocimiento) no ?comercial
cc-by-nc-sa      atribución,reconocimiento  (?:atribución|reconocimiento) no ?comercial compartir ?igual
cc-by-nc-nd      atribución,reconocimiento  (?:atribución|reconocimiento) no ?comercial sin ?(?:obra ?)?derivadas?
odbl-1.0         database,odbl   open database LICENSE|odbl
odc-by-1.0       commons,odc     open data commons attribution LICENSE|odc by
pddl-1.0         dedication,pddl  public domain dedication (?:and )?LICENSE|pddl V1 0
cdla-permissive  permissive      (?:community data LICENSE agreement|cdla) permissive
cdla-sharing     sharing         (?:community data LICENSE agreement|cdla) sharing
ogl-uk-2.0       government,ogl  (?:open government LICENSE|ogl(?: uk)?) V2 0
ogl-uk-3.0       government,ogl  (?:open government LICENSE|ogl(?: uk)?) V3(?: 0)?
ogl-canada       canada          open government LICENSE canada|licence du gouvernement ouvert canada
etalab-2.0       ouverte,etalab  (?:licence ouverte(?: open licence)?|etalab) V2 0
dl-de-by-2.0     datenlizenz,dl  datenlizenz deutschland (?:– )?namensnennung|dl de by 2 0
dl-de-zero-2.0   datenlizenz,dl  datenlizenz deutschland (?:– )?zero|dl de zero 2 0
openrail-m       openrail,rail   (?:creativeml|bigscience|bigcode) open ?rail m
classpath-exception  classpath   with (?:the )?(?:gnu )?classpath exception
llvm-exception   llvm            with llvm exceptions?
gcc-exception    gcc             gcc runtime library exception
"""

_FAMILY_RULES = r"""
gpl              gnu             gnu general public license
apache           apache          apache license
cc-by            cc              cc by
mit              mit             mit license
gpl              general         (?:gnu )?general public LICENSE
gpl              gpl             gnu gpl|gpl LICENSEd?|under (?:the )?gpl
gpl              générale        licence publique générale gnu
gpl              pública         licencia pública general (?:de )?gnu
lgpl             lesser,library  (?:gnu )?(?:lesser|library) (?:general public LICENSE|gpl(?: LICENSE)?)
lgpl             lgpl            lgpl
agpl             affero,agpl     (?:gnu )?affero (?:general public LICENSE|gpl(?: LICENSE)?)|agpl
gfdl             gnu,gfdl        gnu (?:free documentation LICENSE|fdl)|gfdl
apache           apache          apache (?:software LICENSE|licence|licensed|lizenz)|(?:licence|licencia) apache
mit              mit             mit (?:licence|licensed|(?:style|x11|expat) LICENSE)|unter der mit lizenz
mit              mit             (?:LICENSE|licencia|(?:licensed|released) under(?: the)?) mit
mit              expat           expat LICENSE
x11              x11             x11 LICENSE
bsd              bsd             bsd (?:style |like )?(?:LICENSEd?|lizenz)|(?:LICENSE|licencia) bsd
isc              isc             isc LICENSEd?|(?:LICENSE|identifier) isc
mpl              mozilla         mozilla public LICENSE
npl              netscape        netscape public LICENSE
epl              eclipse         eclipse public LICENSE
edl              eclipse         eclipse distribution LICENSE
cpl              common          common public LICENSE
ipl              ibm             ibm public LICENSE
cddl             development,cddl  common development and distribution LICENSE|cddl LICENSEd?
cpal             attribution     common public attribution LICENSE
eupl             european,eupl   european union public LICENSE|eupl
artistic         artistic        (?:under the|perl|clarified) artistic LICENSE
artistic         perl            under the same terms as perl(?: 5)? itself
afl              academic        academic free LICENSE
osl              software        open software LICENSE
ecl              educational     educational community LICENSE
apsl             apple           apple public source LICENSE
ms-pl            microsoft,pl    microsoft public LICENSE|ms pl
ms-rl            microsoft,rl    microsoft reciprocal LICENSE|ms rl
rpl              reciprocal      reciprocal public LICENSE
qpl              q               q public LICENSE
ncsa             ncsa            ncsa (?:open source )?LICENSE
zlib             zlib            zlib (?:libpng )?LICENSE|(?:LICENSE|identifier) zlib
libpng           libpng          libpng LICENSE
openssl          openssl,ssleay  (?:openssl|ssleay) LICENSE
oldap            openldap        openldap public LICENSE
postgresql       postgresql      postgresql LICENSE
sleepycat        sleepycat       sleepycat (?:public )?LICENSE
psf              python,psf      (?:python software foundation|psf) LICENSE
php              php             php LICENSE
ruby             ruby            ruby(?: s)? LICENSE
vim              vim             vim LICENSE
zpl              zope            zope public LICENSE
w3c              w3c             w3c (?:software|document) (?:and document )?(?:notice and )?LICENSE
unicode          unicode         unicode (?:inc )?LICENSE
nasa             nasa            nasa open source agreement
lppl             latex,lppl      latex project public LICENSE|lppl
ofl              font            (?:sil )?open font LICENSE
ubuntu-font      ubuntu          ubuntu font LICENSE
cecill           cecill          cecill
wtfpl            wtfpl           wtfpl
beerware         beerware,ware   beer ?ware LICENSE
unlicense        unlicense       (?:the|LICENSE|identifier) unlicense|unlicense org
hippocratic      hippocratic     hippocratic LICENSE
commons-clause   commons         commons clause
busl             business        business source LICENSE
sspl             server          server side public LICENSE
fsl              functional      functional source LICENSE
elastic          elastic         elastic LICENSE
cc-by            commons         creative commons (?:attribution|by|namensnennung|paternité|atribución|reconocimiento)
lal              art             free art LICENSE|licence art libre
opl              publication     open publication LICENSE
open-game        game            open game LICENSE
ogl              government      open government LICENSE
nlod             norwegian       norwegian LICENSE for open government data
iodl             italian         italian open data LICENSE
openrail         openrail,responsible  openrail|responsible ai LICENSE
"""

_HINT_RULES = r"""
all-rights-reserved  reserved    all rights reserved
all-rights-reserved  vorbehalten  alle rechte vorbehalten
all-rights-reserved  réservés    tous (?:les )?droits (?:sont )?réservés
all-rights-reserved  reservados  todos (?:los derechos|os direitos) reservados|reservados todos los derechos
all-rights-reserved  riservati   tutti i diritti (?:sono )?riservati
all-rights-reserved  voorbehouden  alle rechten voorbehouden
creative-commons  reserved       some rights reserved
creative-commons  commons        creative commons
copyright-notice  copyright,©    (?:copyright (?:c |© )?|© )(?:19|20)\d\d
public-domain    domain          (?:in|into|to) the public domain
public-domain    gemeinfrei,domaine,dominio  gemeinfrei|dans le domaine public|(?:de|en el) dominio público
proprietary      proprietary     proprietary and confidential|confidential and proprietary
proprietary      agreement,eula  end user LICENSE agreement|eula
non-commercial   only            for (?:personal|non ?commercial|research|educational) (?:use|purposes) only
no-redistribution  redistribute  (?:do|may|must) not (?:copy or )?redistribute
no-ai-training   train           (?:may|must) not be used to train (?:ai|artificial intelligence|machine learning)
dual-licensed    dual            dual LICENSEd?
"""

SIGNATURES = (
    *parse_signatures(WORDING, _LICENSE_TEXT_RULES),
    *parse_signatures(VARIANT, _VARIANT_RULES),
    *parse_signatures(FAMILY, _FAMILY_RULES),
    *parse_signatures(HINT, _HINT_RULES),
)
