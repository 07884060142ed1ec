"""Text patterns and key lists of the film record cleaning rules.

These values fix what the cleaning jobs accept, so they are stated here once, as text.
Every pattern is a Java regular expression.  The ``(?Ud)`` prefix makes ``\\s`` and ``\\d``
Unicode-aware (so a no-break space is whitespace) and lets ``.`` match every character
except a line feed.
"""

UNICODE = "(?Ud)"

# IMDb title id inside a link: "tt" and seven ASCII digits; a longer run is cut to seven.
IMDB_ID = r"tt[0-9]{7}"

# Money range: from the first "$" to the last hyphen, em dash or en dash that is not
# followed by a lower-case letter.  The whole span is replaced by a single "$".
MONEY_RANGE = UNICODE + r"\$.*[-—–](?![a-z])"

# Citation marks such as "[3]" with the whitespace after them; removed from budgets.
CITATION = UNICODE + r"\[\d+\]\s*"

# The two money forms, matched ignoring case.
# Form one: "$21.4 million", "$1.5 billion", also the misspelling "millon"/"billon".
MONEY_FORM_ONE = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
# Form two: digit groups such as "$1,234,567" not followed by " million"/" billion".
MONEY_FORM_TWO = r"\$\s*\d{1,3}(?:[,\.]\d{3})+(?!\s[mb]illion)"
# Either form, with the number and the unit's first letter, or the grouped number, as groups.
MONEY_AMOUNT = r"\$\s*(?:(\d+\.?\d*)\s*([mb])illi?on|(\d{1,3}(?:[,\.]\d{3})+)(?!\s[mb]illion))"

# The twelve full English month names, in calendar order.
MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
MONTH = "(?:" + "|".join(MONTHS) + ")"

# The four release-date forms, tried as one alternation (earlier form first at a position).
DATE_FORM_ONE = MONTH + r"\s[123]\d,\s\d{4}"      # "July 11, 1990"
DATE_FORM_TWO = r"\d{4}.[01]\d.[123]\d"          # "1990-07-11", "1990/07/11"
DATE_FORM_THREE = MONTH + r"\s\d{4}"              # "July 1990"
DATE_FORM_FOUR = r"\d{4}"                         # "1990"
DATE_FORMS = (DATE_FORM_ONE, DATE_FORM_TWO, DATE_FORM_THREE, DATE_FORM_FOUR)

# Running time: "1 hour 42 minutes" / "1h 42m" (hours, then optional minutes) or "102 min".
DURATION = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"

# Running-time probes used when profiling the raw texts.
DURATION_MINUTES_ONLY = r"\A\d*\s*minutes\z"
DURATION_STARTS_MINUTES = r"^\d*\s*m"

# Record keys.  A film record must hold one of the director keys and the link key, and
# must not hold the episode-count key.
DIRECTOR_KEYS = ("Director", "Directed by")
LINK_KEY = "imdb_link"
EPISODE_KEY = "No. of episodes"

# Alternate-title keys folded into one ``alt_titles`` map.
ALT_TITLE_KEYS = (
    "Also known as", "Arabic", "Cantonese", "Chinese", "French",
    "Hangul", "Hebrew", "Hepburn", "Japanese", "Literally",
    "Mandarin", "McCune–Reischauer", "Original title", "Polish",
    "Revised Romanization", "Romanized", "Russian",
    "Simplified", "Traditional", "Yiddish",
)

# Synonym keys per canonical field, strongest first; the field's own key comes last.
# The first key present in a record wins, even when it holds JSON null.
FIELD_SYNONYMS = {
    "Writer(s)": ("Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"),
    "Release date": ("Released", "Release Date", "Original release", "Release date"),
    "Producer(s)": ("Producer", "Produced by", "Producer(s)"),
    "Composer(s)": ("Theme music composer", "Music by", "Composer(s)"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies ", "Production company(s)"),
    "Country": ("Country of origin", "Country"),
    "Director": ("Directed by", "Director"),
    "Distributor": ("Distributed by", "Distributor"),
    "Editor(s)": ("Edited by", "Editor(s)"),
    "Running time": ("Length", "Running time"),
}

# Catalogue adult flag values; any other text marks a shifted, malformed row.
ADULT_VALUES = ("True", "False")
