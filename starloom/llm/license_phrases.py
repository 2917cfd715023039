"""Phrases by which licence texts are known when their name isn't given, written by hand.

As in the other rules, words are lower-cased and joined by single spaces ("author's" reads
"author s"). Phrases stand under a keyword that each of them contains.
"""

#: keyword: (label, pattern)
PHRASES = {
    "permission": [
        ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
        ("mit", "(?:the )?above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions"),
        ("isc", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
        ("isc", "provided that the above copyright notice and this permission notice appear in all copies"),
        ("0bsd", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided"),
        ("hpnd", "permission to use copy modify and distribute this software and its documentation for any purpose"),
        ("hpnd", "both that copyright notice and (?:this|that) permission notice appear in supporting documentation"),
        ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
        ("bsd-3-clause", "endorse or promote products derived from this software without specific prior written permission"),
        ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications"),
        ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
        ("ofl", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
        ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of"),
        ("unicode", "permission is hereby granted free of charge to any person obtaining a copy of the unicode data files"),
        ("unicode", "permission is hereby granted free of charge to any person obtaining a copy of data files and any associated documentation"),
        ("x11", "shall not be used in advertising or otherwise to promote the sale use or other dealings in this software without (?:specific )?prior written permission"),
        ("ntp", "permission to use copy modify and distribute this software and its documentation for any purpose with or without fee"),
        ("proprietary", "no part of this (?:[^ ]+ ){1,4}may be reproduced (?:[^ ]+ ){0,30}without (?:the )?(?:prior |express )*(?:written )?permission"),
        ("proprietary", "(?:may|must) not be (?:copied|reproduced|republished|redistributed)(?: [^ ]+){0,8} without (?:[^ ]+ ){0,3}permission"),
        ("with-permission", "(?:reprinted|reproduced|used|republished) (?:by|with) (?:kind )?permission"),
    ],
    "redistribution": [
        ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
        ("bsd", "redistribution and use in source and compiled forms"),
        ("no-redistribution", "(?:no redistribution is (?:permitted|allowed)|redistribution (?:[^ ]+ ){0,4}is (?:strictly )?(?:prohibited|forbidden|not (?:permitted|allowed)))"),
    ],
    "redistributions": [
        ("bsd", "redistributions of source code must retain the (?:above )?copyright notice"),
        ("bsd", "redistributions in binary form must reproduce the above copyright notice"),
        ("apache-1.1", "the end user documentation included with the redistribution if any must include(?: [^ ]+){0,30} redistributions"),
        ("openssl", "redistributions of any form whatsoever must retain the following acknowledgment"),
    ],
    "authorization": [
        ("x11", "shall not be used in advertising or otherwise to promote the sale use or other dealings in this software without prior written authorization"),
    ],
    "advertising materials": [
        ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ],
    "warranty": [
        ("mit", "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement"),
        ("gpl", "without any warranty without even the implied warranty of merchantability or fitness for a particular purpose"),
        ("gpl", "comes with absolutely no warranty"),
        ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
        ("artistic", "this package is provided as is and without any express or implied warranty"),
        ("wtfpl", "this program is free software it comes without any warranty to the extent permitted by applicable law"),
        ("mpl-2.0", "covered software is provided under this license on an as is basis without warranty of any kind"),
    ],
    "warranties": [
        ("artistic", "this package is provided as is and without any express or implied warranties"),
        ("bsd", "this software is provided by the (?:[^ ]+ ){1,8}as is and any express or implied warranties"),
        ("isc", "disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness"),
        ("apache-2.0", "distributed on an as is basis without warranties or conditions of any kind either express or implied"),
        ("epl", "the program is provided on an as is basis without warranties or conditions of any kind"),
        ("cc", "licensor offers the work as is and makes no representations or warranties of any kind concerning the work"),
        ("cc", "the licensor offers the licensed material as is and as available and makes no representations or warranties of any kind"),
    ],
    "free software": [
        ("gpl", "is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
        ("lgpl", "is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
        ("agpl", "is free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
        ("gpl", "our general public licenses are designed to make sure that you have the freedom to distribute copies of free software"),
    ],
    "unencumbered": [
        ("unlicense", "this is free and unencumbered software released into the public domain"),
    ],
    "foundation": [
        ("gpl", "as published by the free software foundation either version [0-9](?: 1)? of the license or (?:at your option )?any later version"),
        ("gpl-2", "as published by the free software foundation (?:either )?version 2 of the license"),
        ("gpl-3", "as published by the free software foundation (?:either )?version 3 of the license"),
        ("gpl", "you should have received a copy of the gnu general public license along with (?:[^ ]+ ){1,6}if not write to the free software foundation"),
        ("apache-1.1", "this product includes software developed by the apache software foundation"),
    ],
    "licensor": [
        ("apache-2.0", "licensor shall mean the copyright owner or entity authorized by the copyright owner that is granting the license"),
        ("cc", "licensor waives the right to collect royalties"),
        ("cc", "the licensor permits others to (?:copy )?distribute (?:display )?and perform the work"),
        ("cc", "you must give appropriate credit(?: [^ ]+){0,40} licensor endorses you or your use"),
        ("eupl", "the licensor grants you a worldwide royalty free non exclusive sublicensable licence"),
    ],
    "compliance with the license": [
        ("apache-2.0", "you may not use this file except in compliance with the license"),
    ],
    "contributor": [
        ("apache-2.0", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
        ("mpl-2.0", "each contributor hereby grants you a world wide royalty free non exclusive license"),
        ("epl", "each contributor hereby grants recipient a non exclusive worldwide royalty free copyright license"),
        ("ms-pl", "each contributor grants you a non exclusive worldwide royalty free copyright license to reproduce its contribution"),
    ],
    "source code form": [
        ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license"),
    ],
    "covered code": [
        ("mpl-1.1", "the initial developer hereby grants you a world wide royalty free non exclusive license(?: [^ ]+){0,80} covered code"),
    ],
    "derivative works": [
        ("apache-2.0", "you may reproduce and distribute copies of the work or derivative works thereof in any medium with or without modifications"),
        ("python", "prepare derivative works distribute and otherwise use python alone or in any derivative version"),
        ("cc-nd", "you may not (?:alter transform or build upon this work|distribute the modified material|create derivative works)(?: [^ ]+){0,6} derivative works"),
        ("no-derivatives", "no derivative works(?: (?:are )?(?:allowed|permitted))?"),
    ],
    "derivative version": [
        ("python", "in the event licensee prepares a derivative work (?:[^ ]+ ){1,40}derivative version"),
        ("python", "use python alone or in any derivative version"),
    ],
    "origin": [
        ("zlib", "the origin of this software must not be misrepresented"),
    ],
    "altered source versions": [
        ("zlib", "altered source versions must be plainly marked as such"),
    ],
    "what the fuck": [
        ("wtfpl", "(?:you just )?do what the fuck you want to"),
    ],
    "beer": [
        ("beerware", "if we meet some day and you think this stuff is worth it you can buy me a beer in return"),
        ("beerware", "the beer ware license"),
    ],
    "for good not evil": [
        ("json", "the software shall be used for good not evil"),
    ],
    "reserved font name": [
        ("ofl", "with reserved font name"),
        ("ofl", "no modified version of the font software may use the reserved font name"),
    ],
    "font software": [
        ("ofl", "this font software is licensed under"),
        ("ofl", "neither the font software nor any of its individual components"),
    ],
    "invariant sections": [
        ("gfdl", "with no invariant sections no front cover texts and no back cover texts"),
    ],
    "standard version": [
        ("artistic", "you may (?:make and give away|distribute) verbatim copies of the (?:source form of the )?standard version"),
    ],
    "public domain": [
        ("public-domain", "(?:released|dedicated|placed|donated|put)(?: [^ ]+){0,4} (?:in|into|to) the public domain"),
        ("public-domain", "(?:is|are|falls|lies) in the public domain"),
        ("public-domain", "public domain (?:dedication|mark|work)"),
        ("public-domain", "the author(?: s)? disclaims? copyright to this source code(?: [^ ]+){0,20} public domain"),
    ],
    "disclaims copyright": [
        ("blessing", "the author disclaims copyright to this source code in place of a legal notice here is a blessing"),
    ],
    "no copyright": [
        ("public-domain", "no copyright (?:is )?(?:claimed|asserted|reserved)"),
        ("public-domain", "no copyright restrictions"),
    ],
    "known copyright restrictions": [
        ("public-domain", "no known copyright restrictions"),
    ],
    "related or neighboring rights": [
        ("cc0", "to the extent possible under law (?:[^ ]+ ){1,12}has waived all copyright and related or neighboring rights"),
    ],
    "creative commons": [
        ("cc", "(?:licensed|released|available|published|distributed) under (?:a|the) creative commons"),
        ("cc", "creative commons (?:corporation|public license|licen[cs]e|deed)"),
        ("cc-by-sa", "creative commons attribution share ?alike"),
        ("cc-by-nc", "creative commons attribution non ?commercial"),
        ("cc-by-nc-sa", "creative commons attribution non ?commercial share ?alike"),
        ("cc-by-nc-nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
        ("cc-by-nd", "creative commons attribution no ?deriv(?:ative)?s?(?: works)?"),
        ("cc0", "creative commons (?:zero|public domain dedication)"),
    ],
    "non commercial": [
        ("non-commercial", "(?:for|to) (?:personal (?:and|or) )?non commercial (?:use|purposes?|research)(?: only)?"),
        ("non-commercial", "non commercial use only"),
    ],
    "noncommercial": [
        ("non-commercial", "for (?:personal (?:and|or) )?noncommercial (?:use|purposes?|research)(?: only)?"),
    ],
    "commercial use": [
        ("non-commercial", "(?:no commercial use|commercial use (?:[^ ]+ ){0,3}(?:is )?(?:strictly )?(?:prohibited|forbidden|not (?:permitted|allowed)))"),
        ("free-use", "free for (?:personal and )?commercial use"),
    ],
    "personal use": [
        ("personal-use", "(?:for|licensed for) (?:your )?personal use only"),
    ],
    "copyright": [
        ("copyright", "copyright(?: c)?(?: [0-9]{4})+"),
        ("copyright", "copyright(?: [^ ]+){1,6} [0-9]{4}"),
        ("proprietary", "(?:is|are) protected by (?:[^ ]+ ){0,3}copyright (?:law|laws|and)"),
    ],
    "confidential": [
        ("proprietary", "(?:proprietary and confidential|confidential and proprietary)"),
        ("proprietary", "unauthorized copying of this file via any medium is strictly prohibited proprietary and confidential"),
    ],
    "unauthorized": [
        ("proprietary", "unauthorized (?:copying|reproduction|duplication|distribution|use)(?: [^ ]+){0,12} (?:is|are) (?:strictly )?(?:prohibited|forbidden)"),
    ],
    "reverse engineer": [
        ("eula", "you (?:may|shall|must|agree) not (?:to )?(?:[^ ]+ ){0,6}reverse engineer"),
    ],
    "end user license agreement": [
        ("eula", "end user license agreement"),
    ],
    "open government": [
        ("ogl-uk", "(?:contains public sector information )?licensed under the open government licence"),
        ("ogl-uk", "open government licence"),
    ],
    "open data commons": [
        ("odc-by", "open data commons attribution licen[cs]e"),
        ("odbl", "open data commons open database licen[cs]e"),
        ("pddl", "open data commons public domain dedication"),
    ],
    "openrail": [
        ("openrail", "(?:(?:creative ?ml|bigscience|bigcode) )?openrail(?: m)?"),
    ],
    "business source": [
        ("busl", "business source licen[cs]e"),
    ],
    "server side public": [
        ("sspl", "server side public licen[cs]e"),
    ],
    "elastic": [
        ("elastic", "elastic licen[cs]e(?: 2 0)?"),
    ],
    "university of illinois": [
        ("ncsa", "university of illinois (?:ncsa )?open source licen[cs]e"),
    ],
    "academic free": [
        ("afl", "licensed under the academic free license|academic free licen[cs]e"),
    ],
    "mulan": [
        ("mulanpsl", "mulan (?:permissive software licen[cs]e|psl)"),
    ],
    "same terms as perl": [
        ("perl", "(?:redistribute it and or modify it )?under the same terms as perl itself"),
    ],
    "same terms as ruby": [
        ("ruby", "under the same terms as ruby"),
    ],
}
