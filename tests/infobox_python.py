"""A plain-Python, row-at-a-time version of the infobox cleaning rules, used by the tests as
a brute-force check of the Spark jobs over whole tables."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

DIRECTOR_KEYS = ("Director", "Directed by")
ALT_KEYS = (
    "Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew", "Hepburn", "Japanese",
    "Literally", "Mandarin", "McCune–Reischauer", "Original title", "Polish", "Revised Romanization", "Romanized",
    "Russian", "Simplified", "Traditional", "Yiddish",
)
SYNONYMS = {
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
MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
FORM_ONE = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
FORM_TWO = r"\$\s*\d{1,3}(?:[,\.]\d{3})+(?!\s[mb]illion)"
DATE_FORMS = (MONTH + r"\s[123]\d,\s\d{4}", r"\d{4}.[01]\d.[123]\d", MONTH + r"\s\d{4}", r"\d{4}")


def load_records(folder: str) -> list[tuple[int, dict]]:
    table = pq.read_table(f"{folder}/wiki_films.parquet", columns=["record_id", "body"]).to_pylist()
    out = []
    for row in table:
        try:
            rec = json.loads(row["body"])
        except (TypeError, ValueError):
            rec = None
        out.append((row["record_id"], rec if isinstance(rec, dict) else {}))
    return out


def compact(v) -> str | None:
    return None if v is None else json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def is_film(rec: dict) -> bool:
    return any(k in rec for k in DIRECTOR_KEYS) and "imdb_link" in rec and "No. of episodes" not in rec


def imdb_id(rec: dict) -> str | None:
    link = rec.get("imdb_link")
    if not isinstance(link, str):
        return None
    m = re.search(r"tt[0-9]{7}", link)
    return m.group(0) if m else None


def films(records):
    return [(rid, rec) for rid, rec in records if is_film(rec)]


def survivors(records):
    first: dict = {}
    for rid, rec in films(records):
        key = imdb_id(rec)
        if key not in first or rid < first[key][0]:
            first[key] = (rid, rec)
    return sorted(first.values(), key=lambda x: x[0])


def alt_titles(rec: dict):
    out = {}
    for k in ALT_KEYS:
        if k in rec:
            v = rec[k]
            out[k] = v if isinstance(v, str) else compact(v)
    return out or None


def merged_fields(rec: dict) -> dict:
    """Canonical field -> winning value, for fields with a present candidate."""
    out = {}
    for field, cands in SYNONYMS.items():
        for k in cands:
            if k in rec:
                out[field] = rec[k]
                break
    return out


def merged_record(rec: dict) -> dict:
    sources = {k for c in SYNONYMS.values() for k in c}
    out = {k: v for k, v in rec.items() if k not in sources and k not in ALT_KEYS}
    out.update(merged_fields(rec))
    return out


def flatten(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, list):
        return " ".join(x if isinstance(x, str) else compact(x) for x in v)
    if isinstance(v, str):
        return v
    return compact(v)


def after(s: str, i: int, wanted) -> int:
    """First position from ``i`` on whose character is not ``wanted``."""
    while i < len(s) and wanted(s[i]):
        i += 1
    return i


def upper_end_of_range(line: str) -> str:
    """Keep only what follows the last dash after the first dollar sign."""
    sign = line.find("$")
    dashes = [i for i, c in enumerate(line) if c in "-—–" and i > sign >= 0 and not "a" <= line[i + 1 : i + 2] <= "z"]
    return line[: sign + 1] + line[dashes[-1] + 1 :] if dashes else line


def without_marks(s: str) -> str:
    """Drop numbers in square brackets and the white space after them."""
    out, i = "", 0
    while i < len(s):
        end = after(s, i + 1, str.isdecimal)
        if s[i] == "[" and end > i + 1 and s[end : end + 1] == "]":
            i = after(s, end + 1, str.isspace)
        else:
            out += s[i]
            i += 1
    return out


def amount_at(s: str, i: int) -> tuple[float | None] | None:
    """The amount that starts right after a dollar sign, in a tuple; None if there is none."""
    i = after(s, i, str.isspace)
    whole = after(s, i, str.isdecimal)
    if whole == i:
        return None
    end = after(s, whole + 1, str.isdecimal) if s[whole : whole + 1] == "." else whole
    word = s[after(s, end, str.isspace) :].lower()
    for unit, scale in (("million", 1e6), ("millon", 1e6), ("billion", 1e9), ("billon", 1e9)):
        if word.startswith(unit):
            return (float(s[i:end]) * scale,)
    ends, at = [], whole
    while whole - i <= 3 and s[at : at + 1] in (",", ".") and s[at + 1 : at + 4].isdecimal() and len(s[at + 1 : at + 4]) == 3:
        at += 4
        ends.append(at)
    for at in reversed(ends):
        if not (s[at : at + 1].isspace() and s[at + 1 : at + 8].lower() in ("million", "billion")):
            number = s[i:at].replace(",", "")
            return (float(number) if number.count(".") < 2 else None,)
    return None


def dollars(s: str, budget: bool = False):
    s = "\n".join(map(upper_end_of_range, s.split("\n")))
    if budget:
        s = without_marks(s)
    found = (amount_at(s, i + 1) for i, c in enumerate(s) if c == "$")
    return next((f[0] for f in found if f), None)


def release_date(s: str):
    m = re.search("(" + "|".join(DATE_FORMS) + ")", s)
    if not m:
        return None
    found = m.group(1)
    try:
        if re.fullmatch(DATE_FORMS[0], found):
            return dt.datetime.strptime(re.sub(r"\s", " ", found), "%B %d, %Y").date()
        if re.fullmatch(DATE_FORMS[1], found):
            return dt.date(int(found[0:4]), int(found[5:7]), int(found[8:10]))
        if re.fullmatch(DATE_FORMS[2], found):
            return dt.datetime.strptime(re.sub(r"\s", " ", found), "%B %Y").date()
        return dt.date(int(found), 1, 1)
    except ValueError:
        return None


def running_minutes(s: str) -> int:
    i = 0
    while i < len(s):
        end = after(s, i, str.isdecimal)
        if end == i:
            i += 1
            continue
        unit = after(s, end, str.isspace)
        if s[unit : unit + 1] == "m":
            return int(s[i:end])
        if s[unit : unit + 1] == "h":
            at = unit + 1
            for letter in "ours":
                at += s[at : at + 1] == letter
            at = after(s, at, str.isspace)
            return 60 * int(s[i:end]) + int(s[at : after(s, at, str.isdecimal)] or 0)
        i = end
    return 0
