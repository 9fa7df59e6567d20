"""Signatures of software and content licences, in order of priority.

A line holds a label, letters without which the pattern cannot match, and the
pattern, which runs over lower-case words joined by single blanks ("version 2 0").
Earlier lines win where two detections cover the same words.
"""

# Sentences that grant a licence or state that one applies.
GRANTS = r"""
agpl-3.0-or-later | affero | gnu affero general public license as published by the free software foundation either version 3( of the license)? or (at your option )?any later version
agpl-3.0 | affero | (licensed|released|distributed) under (the )?(terms of )?(the )?(gnu )?affero general public license,? ?(version|v) ?3( 0)?
agpl | affero | (licensed|released|distributed) under (the )?(terms of )?(the )?(gnu )?affero general public license
lgpl-2.1-or-later | lesser | gnu lesser general public license as published by the free software foundation either version 2 1( of the license)? or (at your option )?any later version
lgpl-3.0-or-later | lesser | gnu lesser general public license as published by the free software foundation either version 3( of the license)? or (at your option )?any later version
lgpl-2.1 | lesser | (licensed|released|distributed) under (the )?(terms of )?(the )?(gnu )?lesser general public license (version|v) ?2 1
lgpl-3.0 | lesser | (licensed|released|distributed) under (the )?(terms of )?(the )?(gnu )?lesser general public license (version|v) ?3( 0)?
lgpl-2.0-or-later | library | gnu library general public license as published by the free software foundation either version 2( of the license)? or (at your option )?any later version
lgpl | lesser | (licensed|released|distributed) under (the )?(terms of )?(the )?(gnu )?lesser general public license
gpl-2.0-or-later | gnu | gnu general public license as published by the free software foundation either version 2( of the license)? or (at your option )?any later version
gpl-3.0-or-later | gnu | gnu general public license as published by the free software foundation either version 3( of the license)? or (at your option )?any later version
gpl-2.0 | general | (licensed|released|distributed|available) under (the )?(terms of )?(the )?(gnu )?general public license (version|v) ?2( 0)?
gpl-3.0 | general | (licensed|released|distributed|available) under (the )?(terms of )?(the )?(gnu )?general public license (version|v) ?3( 0)?
gpl-2.0 | gpl | (licensed|released|distributed|available) under (the )?(terms of )?(the )?(gnu )?gpl ?(version |v)?2( 0)?
gpl-3.0 | gpl | (licensed|released|distributed|available) under (the )?(terms of )?(the )?(gnu )?gpl ?(version |v)?3( 0)?
gpl | general | (licensed|released|distributed|available) under (the )?(terms of )?(the )?(gnu )?general public license
gpl | gpl | (licensed|released|distributed|available) under (the )?(terms of )?(the )?(gnu )?gpl
gpl-warranty | merchantability | without even the implied warranty of merchantability or fitness for a particular purpose see the gnu general public license
gpl-copy | gnu | you should have received a copy of the gnu (lesser |library |affero )?general public license
gfdl-1.3 | documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license version 1 3
gfdl-1.2 | documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license version 1 2
gfdl | documentation | under the terms of the gnu free documentation license
apache-2.0 | apache | licensed under the apache license version 2 0( the license)?
apache-2.0 | apache | (licensed|released|distributed|available) under (the )?(terms of )?(the )?apache( software)? license (version |v)?2( 0)?
apache-1.1 | apache | (licensed|released|distributed|available) under (the )?(terms of )?(the )?apache( software)? license (version |v)?1 1
apache | apache | (licensed|released|distributed|available) under (the )?(terms of )?(the )?apache( software)? license
apache-2.0 | compliance | you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0
mit | mit | (licensed|released|distributed|available) under (the )?(terms of )?(the )?mit( x11)? license
mit | charge | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | noninfringement | the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement
mit-0 | mit | (licensed|released|distributed|available) under (the )?(terms of )?(the )?mit no attribution license
isc | isc | (licensed|released|distributed|available) under (the )?(terms of )?(the )?isc license
isc | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that
0bsd | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd-3-clause | endorse | neither the name of .{1,200}? nor the names of (its|their) contributors may be used to endorse or promote products
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-2-clause | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-3-clause | bsd | (licensed|released|distributed|available) under (the )?(terms of )?(the |a )?(bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)( license)?
bsd-2-clause | bsd | (licensed|released|distributed|available) under (the )?(terms of )?(the |a )?(bsd 2 clause|2 clause bsd|simplified bsd|freebsd)( license)?
bsd | bsd | (licensed|released|distributed|available) under (the )?(terms of )?(the |a )?bsd( style)? license
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0 | mozilla | (licensed|released|distributed|available) under (the )?(terms of )?(the )?mozilla public license (version |v ?)?2( 0)?
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
mpl | mozilla | (licensed|released|distributed|available) under (the )?(terms of )?(the )?mozilla public license
epl-2.0 | eclipse | under the terms of the eclipse public license (version |v ?)?2( 0)?
epl-1.0 | eclipse | under the terms of the eclipse public license (version |v ?)?1( 0)?
epl | eclipse | (licensed|released|distributed|available) under (the )?(terms of )?(the )?eclipse public license
cddl-1.0 | cddl | subject to the terms of the common development and distribution license.{0,40}?cddl
cddl | distribution | (licensed|released|distributed|subject to|under) (to )?(the )?(terms of )?(the )?common development and distribution license
cpl-1.0 | common | under the terms of the common public license (version |v ?)?1 0
eupl-1.2 | european | licensed under the european union public licen[cs]e (version |v ?)?1 2
eupl | european | (licensed|released) under (the )?(terms of )?(the )?european union public licen[cs]e
artistic-2.0 | artistic | (licensed|released|distributed) under (the )?(terms of )?(the )?artistic license (version |v ?)?2( 0)?
artistic | perl | under the (same )?terms as perl itself
artistic | artistic | under the (same )?terms of (either )?the artistic license
perl | perl | (this is free software )?(you can|you may) redistribute it and or modify it under the same terms as perl( 5)?( programming language system)? itself
zlib | zlib | (licensed|released|distributed|available) under (the )?(terms of )?(the )?zlib( libpng)? license
zlib | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
boost-1.0 | boost | distributed under the boost software license version 1 0
boost | boost | (licensed|released|available) under (the )?(terms of )?(the )?boost software license
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | wtfpl | (licensed|released|distributed|available) under (the )?(terms of )?(the )?wtfpl
python-2.0 | python | (licensed|released|distributed|available) under (the )?(terms of )?(the )?python software foundation license
postgresql | postgresql | (licensed|released|distributed|available) under (the )?(terms of )?(the )?postgresql licen[cs]e
ofl-1.1 | sil | (licensed|released|distributed|available) under (the )?(terms of )?(the )?sil open font license (version |v ?)?1 1
ofl | font | (licensed|released|distributed|available) under (the )?(terms of )?(the )?(sil )?open font license
ms-pl | microsoft | (licensed|released|distributed|available) under (the )?(terms of )?(the )?microsoft public license
ms-rl | microsoft | (licensed|released|distributed|available) under (the )?(terms of )?(the )?microsoft reciprocal license
sspl-1.0 | server | (licensed|released|distributed|available) under (the )?(terms of )?(the )?server side public license
busl-1.1 | business | (licensed|released|distributed|available) under (the )?(terms of )?(the )?business source license( 1 1)?
elastic-2.0 | elastic | (licensed|released|distributed|available) under (the )?(terms of )?(the )?elastic license( 2 0)?
odbl-1.0 | database | (licensed|released|made available|available) under (the )?(terms of )?(the )?open (data commons )?database license
odc-by-1.0 | commons | (licensed|released|made available|available) under (the )?(terms of )?(the )?open data commons attribution license
pddl-1.0 | dedication | (licensed|released|made available|available) under (the )?(terms of )?(the )?public domain dedication and license
cc-by-nc-nd-4.0 | cc | (licensed|released|available|shared) under (a |the )?cc by nc nd 4 0
cc-by-nc-sa-4.0 | cc | (licensed|released|available|shared) under (a |the )?cc by nc sa 4 0
cc-by-nc-4.0 | cc | (licensed|released|available|shared) under (a |the )?cc by nc 4 0
cc-by-nd-4.0 | cc | (licensed|released|available|shared) under (a |the )?cc by nd 4 0
cc-by-sa-4.0 | cc | (licensed|released|available|shared) under (a |the )?cc by sa 4 0
cc-by-sa-3.0 | cc | (licensed|released|available|shared) under (a |the )?cc by sa 3 0
cc-by-4.0 | cc | (licensed|released|available|shared) under (a |the )?cc by 4 0
cc-by-3.0 | cc | (licensed|released|available|shared) under (a |the )?cc by 3 0
cc0-1.0 | cc0 | (licensed|released|available|shared|dedicated) under (a |the )?cc0( 1 0)?
cc-by-nc-nd | creative | (licensed|released|available) under (a |the )?creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?( [1-4] 0)?
cc-by-nc-sa | creative | (licensed|released|available) under (a |the )?creative commons attribution non ?commercial share ?alike( [1-4] 0)?
cc-by-nc | creative | (licensed|released|available) under (a |the )?creative commons attribution non ?commercial( [1-4] 0)?
cc-by-nd | creative | (licensed|released|available) under (a |the )?creative commons attribution no ?deriv(ative)?s?( works)?( [1-4] 0)?
cc-by-sa | creative | (licensed|released|available) under (a |the )?creative commons attribution share ?alike( [1-4] 0)?
cc-by | creative | (licensed|released|available) under (a |the )?creative commons attribution( [1-4] 0)?
cc0-1.0 | creative | creative commons (cc0|zero)( 1 0)?( universal)?( public domain dedication)?
proprietary | confidential | (this|the) (document|software|file) (is|contains) (proprietary and confidential|confidential and proprietary)( information)?
proprietary | unauthorized | unauthorized (copying|reproduction|distribution|use) of this (file|document|software|work).{0,60}? is (strictly )?prohibited
proprietary | reproduced | no part of this (publication|book|document|work) may be reproduced
"""

# Names of licences without a sentence that applies them.
NAMES = r"""
agpl-3.0 | agpl | agpl ?(version |v)?3( 0)?( only| or later)?
agpl | affero | gnu affero general public license
lgpl-2.1 | lgpl | lgpl ?(version |v)?2 1( only| or later)?
lgpl-3.0 | lgpl | lgpl ?(version |v)?3( 0)?( only| or later)?
lgpl | lesser | gnu lesser general public license
gpl-2.0 | gpl | gpl ?(version |v)?2( 0)?( only| or later)?
gpl-3.0 | gpl | gpl ?(version |v)?3( 0)?( only| or later)?
gpl-2.0 | gnu | gnu general public license (version |v ?)2
gpl-3.0 | gnu | gnu general public license (version |v ?)3
gpl | gnu | gnu gpl
gpl | gplv2 | gplv2
gpl | gplv3 | gplv3
gfdl | gfdl | gfdl( 1 [123])?
gfdl | gnu | gnu free documentation license
apache-2.0 | apache | apache( software)? license (version |v)?2( 0)?
apache-2.0 | apache | apache 2 0( license)?
apache-1.1 | apache | apache( software)? license (version |v)?1 1
mit | mit | mit licensed?
mit | expat | expat license
x11 | x11 | x11 license
isc | isc | isc license
bsd-4-clause | bsd | (original bsd|bsd 4 clause|4 clause bsd)( license)?
bsd-3-clause | bsd | (new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)( license)?
bsd-2-clause | bsd | (simplified bsd|bsd 2 clause|2 clause bsd)( license)?
bsd | bsd | bsd( style)? license
mpl-2.0 | mpl | mpl ?(version |v ?)?2( 0)?
mpl-1.1 | mpl | mpl ?(version |v ?)?1 1
mpl | mozilla | mozilla public license
epl-2.0 | epl | epl ?(version |v ?)?2 0
epl-1.0 | epl | epl ?(version |v ?)?1 0
epl | eclipse | eclipse public license
cddl | cddl | cddl( 1 [01])?
cpl-1.0 | common | common public license
eupl | eupl | eupl( (v )?1 [12])?
osl-3.0 | open | open software license( (version |v ?)?3 0)?
afl-3.0 | academic | academic free license( (version |v ?)?3 0)?
artistic-2.0 | artistic | artistic license 2( 0)?
artistic | artistic | artistic license
zlib | zlib | zlib( libpng)? license
boost-1.0 | boost | boost software license
unlicense | unlicense | the unlicense
wtfpl | wtfpl | wtfpl
python-2.0 | psf | psf license
python-2.0 | python | python software foundation license
php-3.01 | php | php license( (version |v ?)?3 01)?
ruby | ruby | ruby license
openssl | openssl | openssl license
vim | vim | vim license
ncsa | ncsa | (university of illinois )?ncsa open source license
ecl-2.0 | educational | educational community license( (version |v ?)?2 0)?
upl-1.0 | universal | universal permissive license( (version |v ?)?1 0)?
ofl-1.1 | font | (sil )?open font license
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
sspl-1.0 | sspl | sspl( (v )?1( 0)?)?
sspl-1.0 | server | server side public license
busl-1.1 | business | business source license
elastic-2.0 | elastic | elastic license
odbl-1.0 | odbl | odbl( 1 0)?
odc-by-1.0 | odc | odc by( 1 0)?
pddl-1.0 | pddl | pddl( 1 0)?
cdla-permissive | community | community data license agreement permissive
cdla-sharing | community | community data license agreement sharing
ogl-3.0 | government | open government licen[cs]e( (version |v ?)?3 0)?
cc-by-nc-nd | cc | cc by nc nd( [1-4] [05])?
cc-by-nc-sa | cc | cc by nc sa( [1-4] [05])?
cc-by-nc | cc | cc by nc( [1-4] [05])?
cc-by-nd | cc | cc by nd( [1-4] [05])?
cc-by-sa | cc | cc by sa( [1-4] [05])?
cc-by | cc | cc by( [1-4] [05])?
cc0-1.0 | cc0 | cc0( 1 0)?
creative-commons | creative | creative commons( public)? licen[cs]e
spdx | spdx | spdx license identifier [a-z0-9]+( [0-9]+){0,2}
"""

# Wording that hints at terms without naming a licence.
HINTS = r"""
all-rights-reserved | reserved | all rights reserved
all-rights-reserved | vorbehalten | alle rechte vorbehalten
all-rights-reserved | réservés | tous droits réservés
all-rights-reserved | reservados | todos los derechos reservados
public-domain | domain | (dedicated to|released into|placed in|in) the public domain
public-domain | gemeinfrei | gemeinfrei
copyright-notice | copyright | copyright( c| ©)? (19|20)[0-9]{2}( (19|20)[0-9]{2})?( by)?
permission-required | permission | (without|with) (the )?(prior )?written permission (of|from) the (author|publisher|owner|copyright holder)s?
see-license | license | see (the )?(accompanying )?license( file| txt| md)?( for (more )?(details|information|terms))?
"""
