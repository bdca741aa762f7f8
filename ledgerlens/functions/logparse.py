"""Column expressions that turn one exported log line into transaction fields.

Everything here is a native Spark expression (string, regex and date functions evaluated in the JVM
inside whole-stage code generation); no Python runs per line. Java regex semantics are used, with
``(?U)`` where white space and word boundaries must be Unicode-aware.

Two line shapes are understood:

* strict lines: six ``::``-separated fields, ``time::user::type::amount::place::device``;
* free-form lines: fields found by patterns anywhere in the text (date, ``user<digits>``, a type
  keyword, an amount, the place word that follows the amount, and the device text after the place).
"""

from __future__ import annotations

from pyspark.sql import functions as F

# Characters stripped as white space: Unicode white space plus the four ASCII information separators.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WS_CLASS = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"

# Whole-line junk markers dropped before parsing.
JUNK_MARKERS = ["MALFORMED_LOG", '""', '"', "'"]

# Field separator of strict lines.
STRICT_DELIMITER = "::"

# Transaction type keywords recognised in free-form lines.
TXN_KEYWORDS = ["withdrawal", "deposit", "purchase", "refund", "debit", "cashout", "transfer", "top-up"]

# Words skipped between an amount and the place name.
LOCATION_STOPWORDS = ["of", "to", "in", "at", "atm", "user", "from"]

# Characters stripped around the device text, and device labels removed before it.
DEVICE_STRIP_CHARS = " -|@:/#>."
DEVICE_LABELS = ["device=", "device:", "dev:"]

MISSING = "No data"

# Date-shaped text in free-form lines: dd/dd/dddd or dd-dd-dddd or dddd-dd-dd, then an optional time.
DATE_BODY = r"\b(?:[0-9]{2}[/-][0-9]{2}[/-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?"
DATE_PATTERN = "(?U)" + DATE_BODY
USER_PATTERN = r"(?i)(user[0-9]+)"
TYPE_PATTERN = r"(?iU)\b(" + "|".join(TXN_KEYWORDS) + r")\b"
# An amount starts at the first of its digits, so a run of digits is read once, however long it is.
_AMOUNT = r"(?<![0-9])[0-9]++\.[0-9]++"
AMOUNT_PATTERN = "(" + _AMOUNT + ")"


def _run(words: list[str]) -> str:
    """White space, separator characters and some of the stop words. Possessive quantifiers never read a run again."""
    return r"(?:\s*+(?:[-|@:#./]++|\b(?:" + "|".join(words) + r"):?\b))*+"


_RUN = _run(LOCATION_STOPWORDS)
_LONG_WORDS = [w for w in LOCATION_STOPWORDS if len(w) >= 3]
_PLACE = r"\s*+((?-i:[A-Za-z]{3,}+))"
# What follows the first amount that has a place: behind the run between them, or a stop word of three or more letters in it.
PLACE_TAIL = (
    "(?isU)" + _AMOUNT + "[$€£]?+(?:(?=" + _RUN + _PLACE + ")|(?=" + _run([w for w in LOCATION_STOPWORDS if len(w) < 3])
    + r"\s*+\b(?:" + "|".join(_LONG_WORDS) + r"):?\b))(.*+)"
)
PLACE_AFTER_RUN = "(?isU)^" + _RUN + _PLACE
# The last stop word of three or more letters in a run, with the text before and after it.
_LONG_STOPWORD = r"(?isU)^(.*)\b(" + "|".join(_LONG_WORDS) + r")\b(.*)$"

# Timestamp layouts, tried in order; each must match the whole text. Day, month, hour, minute and
# second take one or two digits, the year four, and any white space separates date and time.
_D = r"(3[01]|[12][0-9]|0[1-9]|[1-9])"
_M = r"(1[0-2]|0[1-9]|[1-9])"
_Y = r"([0-9]{4})"
_HMS = r"(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):(6[01]|[0-5][0-9]|[0-9])"
TIMESTAMP_LAYOUTS = [
    # day/month/year hour:minute:second
    (r"(?U)^" + _D + "/" + _M + "/" + _Y + r"\s+" + _HMS + "$", ("d", "m", "y", "H", "M", "S")),
    # day/month/year
    (r"(?U)^" + _D + "/" + _M + "/" + _Y + "$", ("d", "m", "y")),
    # year-month-day hour:minute:second
    (r"(?U)^" + _Y + "-" + _M + "-" + _D + r"\s+" + _HMS + "$", ("y", "m", "d", "H", "M", "S")),
    # year-month-day
    (r"(?U)^" + _Y + "-" + _M + "-" + _D + "$", ("y", "m", "d")),
]


def _lit(s: str) -> F.Column:
    return F.lit(s)


def trim_ws(c: F.Column) -> F.Column:
    """Strip leading and trailing white space, Unicode white space included (linear time)."""
    return F.trim(c, _lit(WHITESPACE_CHARS))


def _ltrim_chars(c: F.Column, chars: str) -> F.Column:
    return F.ltrim(c, _lit(chars))


def _rtrim_chars(c: F.Column, chars: str) -> F.Column:
    return F.rtrim(c, _lit(chars))


def _extract(c: F.Column, pattern: str, idx: int = 1) -> F.Column:
    """Leftmost match group, or null when the pattern does not match. The group must not be able to match nothing."""
    return F.nullif(F.regexp_extract(c, pattern, idx), F.lit(""))


def is_junk(line: F.Column) -> F.Column:
    return (line == "") | line.isin(JUNK_MARKERS)


def normalize_timestamp(text: F.Column) -> F.Column:
    """Zone-less timestamp from text in one of the four layouts; null when none fits or the date is
    not a real one (31 April, 29 February of a common year, second 60).

    The layout is chosen by a whole-text match; its numbers are then read from one split of the text
    on non-digits. The text and its split are bound once, as lambda arguments, so the expression
    refers to ``text`` a single time: when Spark inlines the result into a filter below the
    projection that computes it, the condition stays the size of one parse.
    """

    def from_parts(x: F.Column) -> F.Column:
        t, nums = x["t"], x["nums"]
        options = []
        for pattern, names in TIMESTAMP_LAYOUTS:
            # A matching text starts with a digit, so piece i is the i-th number of the layout.
            fields = {n: F.get(nums, i).cast("int") for i, n in enumerate(names)}
            y, m, d = fields["y"], fields["m"], fields["d"]
            hh = fields.get("H", F.lit(0))
            mi = fields.get("M", F.lit(0))
            ss = fields.get("S", F.lit(0))
            made = F.try_make_timestamp_ntz(y, m, d, hh, mi, ss.cast("decimal(16,6)"))
            options.append(F.when(t.rlike(pattern), F.when((ss <= 59) & (y >= 1), made)))
        return F.coalesce(*options)

    bound = F.transform(F.array(text), lambda t: F.struct(t.alias("t"), F.split(t, "[^0-9]+", -1).alias("nums")))
    return F.get(F.transform(bound, from_parts), 0)


def strict_parts(line: F.Column) -> F.Column:
    """The ``::``-separated parts of a line (more or fewer than six means not strict)."""
    return F.split(line, STRICT_DELIMITER, -1)


def strict_fields(parts: F.Column) -> dict[str, F.Column]:
    """Fields of a strict line from its parts; ``is_strict`` tells whether the line is strict."""
    p = [trim_ws(F.get(parts, i)) for i in range(6)]
    is_strict = (F.size(parts) == 6) & (p[4] != "None") & (p[5] != "None")
    user = F.replace(F.replace(p[1], _lit("usr:"), _lit("")), _lit("user:"), _lit(""))
    amount = F.when(p[3].rlike(r"^[0-9]+\.[0-9]+$"), p[3].cast("double"))
    return {
        "is_strict": is_strict,
        "ts_text": p[0],
        "user_id": user,
        "txn_type": F.lower(p[2]),
        "txn_amount": amount,
        "location": p[4],
        "device": p[5],
    }


def date_text(line: F.Column) -> F.Column:
    """The first date-shaped text of a free-form line, or null."""
    return _extract(line, DATE_PATTERN, 0)


def extract_user(line: F.Column) -> F.Column:
    return _extract(line, USER_PATTERN)


def extract_txn_type(line: F.Column) -> F.Column:
    return F.lower(_extract(line, TYPE_PATTERN))


def extract_amount(line: F.Column) -> F.Column:
    return _extract(line, AMOUNT_PATTERN).cast("double")


def place_tail(line: F.Column) -> F.Column:
    """The text behind the first amount of a free-form line that a place follows, or null."""
    return _extract(line, PLACE_TAIL, 2)


def location_from_tail(tail: F.Column) -> F.Column:
    """``struct(location, after)``: the letters behind the run, or else the last long stop word inside it, and what follows."""
    place = F.regexp_extract(tail, PLACE_AFTER_RUN, 1)
    run = F.regexp_extract(tail, "(?isU)^" + _RUN, 0)
    stop_rest = F.concat(F.regexp_extract(run, _LONG_STOPWORD, 3), F.substring(tail, F.length(run) + 1, F.length(tail)))
    return F.when(
        tail.isNotNull(),
        F.struct(
            F.when(place != "", place).otherwise(F.regexp_extract(run, _LONG_STOPWORD, 2)).alias("location"),
            F.when(place != "", F.regexp_extract(tail, PLACE_AFTER_RUN + "(.*+)", 2)).otherwise(stop_rest).alias("after"),
        ),
    )


def location_value(loc: F.Column) -> F.Column:
    return F.when(loc.isNull() | (loc["location"] == "None"), F.lit(MISSING)).otherwise(loc["location"])


def device_text(after: F.Column) -> F.Column:
    """Steps before the device is cut out: separators, a leading date, separators again, a label."""
    rest = _ltrim_chars(after, DEVICE_STRIP_CHARS)
    rest = _ltrim_chars(F.regexp_replace(rest, _lit("(?U)^" + DATE_BODY), _lit("")), DEVICE_STRIP_CHARS)
    label = "(?i)^(?:" + "|".join(DEVICE_LABELS) + ")" + WS_CLASS + "*"
    return F.regexp_replace(rest, _lit(label), _lit(""))


def device_value(rest: F.Column) -> F.Column:
    """Text in ``<...>`` at the start, else the text less trailing separators; empty or ``None`` is
    ``No data``; null (no place match) is ``No data`` too."""
    dev = F.when(rest.rlike("^<[^>]+>"), F.regexp_extract(rest, "^<([^>]+)>", 1)).otherwise(
        _rtrim_chars(rest, DEVICE_STRIP_CHARS)
    )
    return F.when(dev.isNull() | (dev == "") | (dev == "None"), F.lit(MISSING)).otherwise(dev)


def is_empty_record(ts: F.Column, user: F.Column, txn_type: F.Column) -> F.Column:
    """True when time, user and type are all missing or empty."""
    # User and type are tested first: they are cheaper than the time and usually present.
    return (user.isNull() | (user == "")) & (txn_type.isNull() | (txn_type == "")) & ts.isNull()
