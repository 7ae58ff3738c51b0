"""Ordered license signatures, written over lower-cased words joined by single spaces.

Each line reads ``label | keyword | pattern``. A pattern is tried only on texts that hold
its keyword, and matches whole words. Tiers go from exact license names to loose hints; a
find that lies inside a find of a better tier is dropped.
"""

#: A named license with its version, or wording that only one license has.
EXACT = r"""
agpl-3.0 | affero | gnu affero general public license(?: as published by the free software foundation)?(?: either)? v(?:ersion )?3
agpl-3.0 | agpl | (?:gnu )?agpl(?: license)?(?: v| version)? ?3(?: 0)?(?: or later| only)?
agpl-1.0 | affero | affero general public license(?: v| version)? ?1(?: 0)?
gpl-3.0 | public license | (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)? v(?:ersion )?3(?: 0)?
gpl-3.0 | gpl | (?:gnu )?gpl(?: license)?(?: v| version)? ?3(?: 0)?(?: or later| only)?
gpl-3.0 | gplv3 | gplv3
gpl-2.0 | public license | (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)? v(?:ersion )?2(?: 0)?
gpl-2.0 | gpl | (?:gnu )?gpl(?: license)?(?: v| version)? ?2(?: 0)?(?: or later| only)?
gpl-2.0 | gplv2 | gplv2
gpl-1.0 | public license | (?:gnu )?general public license v(?:ersion )?1(?: 0)?
lgpl-3.0 | lesser | (?:gnu )?lesser general public license(?: as published by the free software foundation)?(?: either)? v(?:ersion )?3(?: 0)?
lgpl-3.0 | lgpl | (?:gnu )?lgpl(?: v| version)? ?3(?: 0)?(?: or later| only)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public license(?: as published by the free software foundation)?(?: either)? v(?:ersion )?2 1
lgpl-2.1 | lgpl | (?:gnu )?lgpl(?: v| version)? ?2 1(?: or later| only)?
lgpl-2.0 | library general | (?:gnu )?library general public license(?: v| version)? ?2(?: 0)?
lgpl-2.0 | lgpl | (?:gnu )?lgpl(?: v| version)? ?2 0(?: or later| only)?
gfdl-1.3 | documentation license | (?:gnu )?free documentation license v(?:ersion )?1 3
gfdl-1.2 | documentation license | (?:gnu )?free documentation license v(?:ersion )?1 2
gfdl-1.1 | documentation license | (?:gnu )?free documentation license v(?:ersion )?1 1
apache-2.0 | apache | (?:the )?apache(?: software)?(?: license)?(?: v| version)? ?2(?: 0)?
apache-2.0 | apache org | www apache org licenses license 2 0
apache-2.0 | apache | apache org licenses license 2 0
apache-1.1 | apache | apache(?: software)? license(?: v| version)? ?1 1
apache-1.0 | apache | apache(?: software)? license(?: v| version)? ?1 0
mit | free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | substantial portions | shall be included in all copies or substantial portions of the software
mit-0 | mit | mit no attribution(?: license)?
x11 | x11 | (?:the )?(?:mit )?x11 license
isc | permission to use | permission to use copy modify and or distribute this software for any purpose with or without fee
0bsd | zero clause | (?:bsd )?zero clause(?: bsd)?(?: license)?
0bsd | 0bsd | 0bsd
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display
bsd-4-clause | bsd | (?:original|4 clause|four clause) bsd(?: license)?
bsd-4-clause | bsd | bsd 4 clause(?: license)?
bsd-3-clause | bsd | (?:new|modified|revised|3 clause|three clause) bsd(?: license)?
bsd-3-clause | bsd | bsd 3 clause(?: license)?
bsd-3-clause | endorse or promote | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-2-clause | bsd | (?:simplified|freebsd|2 clause|two clause) bsd(?: license)?
bsd-2-clause | bsd | bsd 2 clause(?: license)?
bsd-2-clause | binary forms | redistribution and use in source and binary forms with or without modification are permitted
bsd-1-clause | bsd | bsd 1 clause(?: license)?
mpl-2.0 | mozilla | mozilla public license(?: v| version)? ?2(?: 0)?
mpl-2.0 | mpl | mpl(?: v| version)? ?2(?: 0)?
mpl-1.1 | mozilla | mozilla public license(?: v| version)? ?1 1
mpl-1.1 | mpl | mpl(?: v| version)? ?1 1
mpl-1.0 | mozilla | mozilla public license(?: v| version)? ?1 0
epl-2.0 | eclipse | eclipse public license(?: v| version)? ?2(?: 0)?
epl-1.0 | eclipse | eclipse public license(?: v| version)? ?1(?: 0)?
edl-1.0 | eclipse | eclipse distribution license(?: v| version)? ?1(?: 0)?
cddl-1.1 | distribution license | common development and distribution license(?: cddl)?(?: v| version)? ?1 1
cddl-1.0 | distribution license | common development and distribution license(?: cddl)?(?: v| version)? ?1 0
cddl-1.0 | cddl | cddl(?: v| version)? ?1 0
cpl-1.0 | common public | common public license(?: v| version)? ?1(?: 0)?
eupl-1.2 | european union | european union public licen[cs]e(?: eupl)?(?: v| version)? ?1 2
eupl-1.1 | european union | european union public licen[cs]e(?: eupl)?(?: v| version)? ?1 1
eupl-1.2 | eupl | eupl(?: v| version)? ?1 2
artistic-2.0 | artistic | artistic license(?: v| version)? ?2(?: 0)?
artistic-1.0 | artistic | artistic license(?: v| version)? ?1(?: 0)?
bsl-1.0 | boost | boost software license(?: v| version)?(?: ?1(?: 0)?)?
busl-1.1 | business source | business source license(?: v| version)? ?1 1
osl-3.0 | open software | open software license(?: v| version)? ?3(?: 0)?
osl-2.1 | open software | open software license(?: v| version)? ?2 1
afl-3.0 | academic free | academic free license(?: v| version)? ?3(?: 0)?
afl-2.1 | academic free | academic free license(?: v| version)? ?2 1
ms-pl | microsoft | microsoft public license(?: ms pl)?
ms-rl | microsoft | microsoft reciprocal license(?: ms rl)?
zlib | misrepresented | the origin of this software must not be misrepresented
zlib | zlib | (?:the )?zlib(?: libpng)? license
libpng | png reference | png reference library license(?: version 2)?
libpng | libpng | libpng license(?: version 2)?
unlicense | public domain | this is free and unencumbered software released into the public domain
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl
wtfpl | what the | do what the \w+ you want to public license
cc0-1.0 | cc0 | (?:creative commons )?cc0(?: 1 0)?(?: universal)?
cc0-1.0 | publicdomain | creativecommons org publicdomain zero 1 0
cc-by-4.0 | attribution | (?:creative commons )?attribution 4 0(?: international)?
cc-by-4.0 | cc by | cc by 4 0
cc-by-4.0 | creativecommons | creativecommons org licenses by 4 0
cc-by-3.0 | attribution | (?:creative commons )?attribution 3 0(?: unported)?
cc-by-3.0 | cc by | cc by 3 0
cc-by-3.0 | creativecommons | creativecommons org licenses by 3 0
cc-by-2.0 | cc by | cc by 2 [05]
cc-by-sa-4.0 | attribution | (?:creative commons )?attribution share ?alike 4 0(?: international)?
cc-by-sa-4.0 | cc by sa | cc by sa 4 0
cc-by-sa-4.0 | creativecommons | creativecommons org licenses by sa 4 0
cc-by-sa-3.0 | attribution | (?:creative commons )?attribution share ?alike 3 0(?: unported)?
cc-by-sa-3.0 | cc by sa | cc by sa 3 0
cc-by-sa-3.0 | creativecommons | creativecommons org licenses by sa 3 0
cc-by-sa-2.0 | cc by sa | cc by sa 2 [05]
cc-by-nc-4.0 | attribution | (?:creative commons )?attribution non ?commercial 4 0(?: international)?
cc-by-nc-4.0 | cc by nc | cc by nc 4 0
cc-by-nc-4.0 | creativecommons | creativecommons org licenses by nc 4 0
cc-by-nc-3.0 | cc by nc | cc by nc 3 0
cc-by-nc-sa-4.0 | attribution | (?:creative commons )?attribution non ?commercial share ?alike 4 0(?: international)?
cc-by-nc-sa-4.0 | cc by nc | cc by nc sa 4 0
cc-by-nc-sa-4.0 | creativecommons | creativecommons org licenses by nc sa 4 0
cc-by-nc-sa-3.0 | cc by nc | cc by nc sa 3 0
cc-by-nc-nd-4.0 | attribution | (?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?s 4 0(?: international)?
cc-by-nc-nd-4.0 | cc by nc | cc by nc nd 4 0
cc-by-nc-nd-4.0 | creativecommons | creativecommons org licenses by nc nd 4 0
cc-by-nc-nd-3.0 | cc by nc | cc by nc nd 3 0
cc-by-nd-4.0 | attribution | (?:creative commons )?attribution no ?deriv(?:ative)?s 4 0(?: international)?
cc-by-nd-4.0 | cc by nd | cc by nd 4 0
cc-by-nd-4.0 | creativecommons | creativecommons org licenses by nd 4 0
odbl-1.0 | open database | open (?:data commons open )?database license(?: odbl)?(?: v| version)?(?: ?1 0)?
odc-by-1.0 | data commons | open data commons attribution license(?: v| version)?(?: ?1 0)?
pddl-1.0 | data commons | open data commons public domain dedication(?: and)? license
ofl-1.1 | open font | sil open font license(?: v| version)?(?: ?1 1)?
ofl-1.1 | ofl | ofl(?: v| version)? ?1 1
lppl-1.3c | latex | latex project public license(?: v| version)?(?: ?1 3c?)?
psf-2.0 | python software | python software foundation license(?: agreement)?(?: version 2)?
psf-2.0 | psf | psf license(?: agreement)?(?: version 2)?
php-3.01 | php | php license(?: v| version)? ?3 01
php-3.0 | php | php license(?: v| version)? ?3 0
postgresql | postgresql | postgresql licen[cs]e
ruby | ruby | ruby license
vim | vim | vim license
sspl-1.0 | server side | server side public license(?: v| version)?(?: ?1)?
elastic-2.0 | elastic | elastic license(?: v| version)? ?2(?: 0)?
openssl | openssl | openssl license
ssleay | ssleay | (?:original )?ssleay license
ncsa | ncsa | (?:university of illinois )?ncsa open source license
w3c | w3c | w3c software(?: notice and)? license
zpl-2.1 | zope | zope public license(?: v| version)?(?: ?2 1)?
qpl-1.0 | public license | q public license(?: v| version)?(?: ?1 0)?
ipl-1.0 | ibm | ibm public license(?: v| version)?(?: ?1 0)?
apsl-2.0 | apple | apple public source license(?: v| version)?(?: ?2 0)?
npl-1.1 | netscape | netscape public license(?: v| version)?(?: ?1 [01])?
sleepycat | sleepycat | sleepycat(?: public)? license
upl-1.0 | universal permissive | universal permissive license(?: v| version)?(?: ?1 0)?
mulan-2.0 | mulan | mulan (?:psl|permissive software license)(?: v| version)? ?2
cecill-2.1 | cecill | cecill(?: free software license)?(?: agreement)?(?: v| version)? ?2 1
cecill-b | cecill | cecill b
cecill-c | cecill | cecill c
ecl-2.0 | educational | educational community license(?: v| version)?(?: ?2 0)?
ogl-uk-3.0 | government licen | open government licen[cs]e(?: v| version)? ?3(?: 0)?
openrail-m | rail | (?:creativeml |bigscience )?open ?rail m
llama-community | llama | llama(?: 2| 3| 3 1)? community license(?: agreement)?
beerware | beer | beer ?ware license
json | good not evil | the software shall be used for good not evil
"""

#: A license family by name, with no version that counts.
FAMILY = r"""
agpl | affero | (?:gnu )?affero general public license
agpl | agpl | agpl
lgpl | lesser | (?:gnu )?lesser general public license
lgpl | lgpl | lgpl
gpl | gpl | (?:gnu )?gpl
gfdl | documentation license | (?:gnu )?free documentation license
gfdl | gfdl | gfdl
apache | apache | apache(?: software)? licen[cs]ed?
mit | mit licen | (?:the )?mit licen[cs]ed?
mit | licensed under | licensed under (?:the )?mit
isc | isc | (?:the )?isc license
bsd | bsd | bsd(?: style)? licen[cs]ed?
mpl | mozilla | mozilla public license
epl | eclipse | eclipse public license
cddl | cddl | cddl
cddl | distribution license | common development and distribution license
eupl | eupl | eupl
eupl | european union | european union public licen[cs]e
artistic | artistic | artistic license
osl | open software | open software license
afl | academic free | academic free license
busl | business source | business source license
elastic | elastic | elastic license
php | php | php license
cecill | cecill | cecill
ogl | government licen | open government licen[cs]e
rail | responsible ai | responsible ai licen[cs]es?
cc-by-nc-nd | cc by nc | cc by nc nd
cc-by-nc-sa | cc by nc | cc by nc sa
cc-by-nc | cc by nc | cc by nc
cc-by-nd | cc by nd | cc by nd
cc-by-sa | cc by sa | cc by sa
cc-by-nc-nd | attribution | attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc-sa | attribution | attribution non ?commercial share ?alike
cc-by-nc | attribution | attribution non ?commercial
cc-by-nd | attribution | attribution no ?deriv(?:ative)?s
cc-by-sa | attribution | attribution share ?alike
cc | creative commons | creative commons(?: licen[cs]ed?)?
cc | creativecommons | creativecommons org(?: licenses)?
public-domain | public domain | (?:released |placed |dedicated )?(?:in|into|to) the public domain
public-domain | public domain | public domain dedication
"""

#: Wording that speaks of rights without naming a license.
HINT = r"""
proprietary | confidential | proprietary and confidential
proprietary | proprietary | proprietary (?:software|license|information)
proprietary | without permission | may not be (?:copied|reproduced|distributed|used) without permission
proprietary | written | without (?:the )?(?:express |prior )*written (?:permission|consent)
commercial | commercial licen | commercial licen[cs]e
non-commercial | commercial use | (?:for )?non ?commercial use only
non-commercial | commercial purposes | not for commercial purposes
non-commercial | personal use | for personal use only
research-only | research purposes | for research purposes only
copyright | copyright | copyright(?: c)?(?: (?:19|20)\d\d)+
copyright | copyright | copyrighted material
copyright | copr | copr (?:19|20)\d\d
trademark | trademark | registered trademarks? of
warranty | warranty | without warranty of any kind
warranty | warranties | without warranties or conditions of any kind
warranty | as is | provided as is
liability | liable | in no event shall the (?:authors?|copyright holders?)(?: or \w+)* be liable
redistribution | redistribut | free to (?:use )?(?:copy )?(?:modify )?(?:and )?redistribute
redistribution | redistributed | may be (?:freely )?redistributed
eula | end user | end user licen[cs]e agreement
terms | terms of | subject to (?:the )?terms of (?:use|service)
licensed | licensed under | licensed under (?:the )?\w+
license-file | license file | see (?:the )?(?:accompanying )?license file
license-id | spdx | spdx license identifier
open-source | open source | open source licen[cs]ed?
free-software | free software | this (?:program|library) is free software
"""

#: Phrases that every scan reports wherever they stand, whatever longer name covers them.
ALWAYS = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
