"""Licence phrases and notices to look for, in lower-case words.

Phrases name a licence and count wherever their words stand; notices are
recognised by the part of them that a text holds.
"""

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
}

NOTICES = {
    "mit": """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files the software to deal in the software without restriction including without limitation the
        rights to use copy modify merge publish distribute sublicense and or sell copies of the software""",
    "apache": """licensed under the apache license version 2 0 the license you may not use this file except in compliance
        with the license you may obtain a copy of the license at""",
    "gpl": """this program is free software you can redistribute it and or modify it under the terms of the gnu general
        public license as published by the free software foundation""",
    "bsd": """redistribution and use in source and binary forms with or without modification are permitted provided that
        the following conditions are met redistributions of source code must retain the above copyright notice""",
    "mpl": """this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not
        distributed with this file you can obtain one at""",
}
