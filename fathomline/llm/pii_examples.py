"""Labelled spans to train and measure the personal-data scanner on. All people and numbers are random."""

from __future__ import annotations

import random
import string

# # is a digit, @ a small letter; the part between < and > is the span.
_PERSONAL_FORMS = [
    "call me at <(###) ###-####> after", "phone: <###-###-####> or", "tel. <0## ### ## ##> in", "reach us on <0## ## ## ##> or", "fax <###.###.####> for",
    "mobile number <07### ######> please", "write to <@@@@@.@@@@@@ at @@@@@@@ dot com> for", "mail <@@@@@@ (at) @@@@@@.org> to",
    "SSN <###-##-####> of", "social security number <###-##-####> was", "IBAN <DE## #### #### #### #### ##> of",
    "account <GB##@@@@##############> at", "ip address <2001:db8:####:##::#@> of", "born on <##/##/19##> in", "passport no. <@########> of",
]
_HARMLESS_FORMS = [
    "on <####-##-##> the", "pages <###-###> of", "for <#,###.##> in total", "rows <###.###.####> of the table", "score <##-##> at",
    "version <#.##.####> has", "at <##:##:##> the", "in <19##/20##> as", "equation <##.##.##> shows", "order <###-##-####> was sent",
    "part <###-###-####> fits", "stars <########> away", "meet at <@@@@@@@ at @@@@@ dot> the", "room <(###) ###> on", "code <@@## #### ####> in",
    "ISBN <#-###-#####-#> by", "about <## ### ###> people", "ratio <#:##:##> of", "items <#### ####> in",
    "values <################ ############> in", "series <######## ######## ######## ####> of", "key <######-###########> of",
]
_SYLLABLES = ["an", "the", "er", "tion", "re", "on", "st", "en", "es", "or", "ti", "al", "un", "de", "la"]


def labelled_spans(count: int, seed: int) -> list[tuple[str, int, int, bool]]:
    """``count`` texts with the bounds of a span in each and whether it is personal data."""
    rng = random.Random(seed)
    prose = lambda: " ".join("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(8))
    fill = {"#": string.digits, "@": string.ascii_lowercase}
    found = []
    for _ in range(count):
        personal = rng.random() < 0.5
        form = "".join(rng.choice(fill.get(c, c)) for c in rng.choice(_PERSONAL_FORMS if personal else _HARMLESS_FORMS))
        before, span, after = form.replace(">", "<").split("<")
        if rng.random() < 0.2:  # without the words around it, only the form is left to judge by
            before = after = " "
        if rng.random() < 0.2:  # another figure right before it
            before += rng.choice([f"{rng.randint(1, 12)} ", f"{rng.randint(1950, 2029)} ", f"{rng.randint(100, 999)} - "])
        lead = f"{prose()} {before}"
        found.append((f"{lead}{span}{after} {prose()}", len(lead), len(lead) + len(span), personal))
    return found
