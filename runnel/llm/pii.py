"""Personal data in texts replaced by surrogates of the same kind and shape.

E-mail and network addresses, phone, card and account numbers, secrets, and names after a
form of address or a title are found by one pattern. A name found once is also replaced
wherever else one of its words stands in the same text, capitalised alike. Each value gets a surrogate derived from a secret key
and its own normal form (case and separators ignored), so every mention of a value, in
whatever format and document, gets the same surrogate, laid out like that mention. Names
keep the gender of their form of address and, like other letters, their script.

Surrogates are checked over the whole corpus: where two values would share one, or one would
equal a value that really occurs, all but one move on to their next surrogate. Only
DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.llm.columns import unused
from runnel.session import stored

MALE = ["Mr", "Herrn", "Herr", "Monsieur", "Señor", "господин"]
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "госпожа"]
EITHER = ["Dr", "Doctor", "Prof", "Professor"]
TITLES = sorted(MALE + FEMALE + EITHER, key=len, reverse=True)
_TITLE = rf"(?:(?:{'|'.join(TITLES)})\b\.?\s){{1,3}}(?:\p{{Lu}}\.\s?){{0,3}}"  # initials may follow
_NAME = r"\p{Lu}(?:\p{L}+|['’-]\p{L}{2,})(?:['’-]\p{L}{2,})*"
_SECRET = r"(?i:\b(?:token|secret|password|passwd|api[_-]?key)\b[\"']?\s{0,3}[=:]\s{0,3}[\"']?)"
_GAP = r"[^\p{L}\p{N}\n]{0,6}"
_PATTERNS = [
    r"[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",  # e-mail
    rf"(?=[tspaTSPA]){_SECRET}[^\s\"']{{6,}}",
    r"[0-9a-fA-F]{32,}+(?![\p{L}\p{N}])",  # keys and digests
    r"(?=\d)(?:\d{1,3}\.){3}\d{1,3}(?![\p{L}\p{N}]|\.\d)",  # IPv4
    r"(?=[0-9a-fA-F:]{0,30}\d)(?:(?:[0-9a-fA-F]{1,4}:){7}|(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){0,5}:)[0-9a-fA-F]{1,4}(?![\p{L}\p{N}:])",  # IPv6
    rf"(?=[+(])(?:\+\d{{1,3}}{_GAP})?\(\d{{2,4}}\){_GAP}\d{{3,4}}[ .-]?\d{{3,4}}(?!\d)",  # phones
    r"\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\d)",
    r"\d{3}-(?:\d{2}|\d{3})-\d{4}(?![\p{L}\p{N}-])",
    r"\d{3}([. ])\d{3}\1\d{4}(?![\p{L}\p{N}]|[.,]\d)",
    r"0\d{2,4}[ /-]\d{5,8}(?![\p{L}\p{N}]|[.,-]\d)",
    r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",  # IBAN
    r"\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\p{L}\p{N}])",  # cards
    rf"(?=[{''.join(sorted({t[0] for t in TITLES}))}]){_TITLE}{_NAME}(?: {_NAME})?",
]
# a value starts where a word could start; one check for all patterns keeps the scan fast
_OPEN = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(_PATTERNS)}"
PATTERN = f"{_OPEN})"
# what stays in front of a replaced value: a country code, what names a secret, a form of address
_KEPT = rf"^(?:\+\d{{1,3}}|{_SECRET}|{_TITLE})"

# letters that stand in for others of their script, and name parts by script
_ALPHABETS = {r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхчш", r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω"}
_LATIN = "abcdefghijklmnopqrstuvwxyz"
_SYLLABLES = {
    "latin": ["ba", "be", "da", "do", "fa", "fe", "ga", "ha", "jo", "ka", "ke", "la", "li", "ma", "mi", "na", "no", "ra", "ro", "sa", "se", "ta", "to", "va"],
    "greek": ["βα", "βε", "γα", "γο", "δα", "δο", "ζα", "ζη", "κα", "κο", "λα", "λι", "μα", "μι", "να", "νο", "πα", "πε", "ρα", "ρο", "σα", "σε", "τα", "το"],
    "cyrillic": ["ба", "бе", "ва", "ве", "га", "да", "до", "за", "ка", "ко", "ла", "ли", "ма", "ми", "на", "но", "ра", "ро", "са", "се", "та", "то", "фа", "ха"],
}
_ENDINGS = {
    "latin": {"male": ["rd", "n", "lf", "s"], "female": ["na", "lia", "ra", "tta"], "given": ["n", "na", "ra", "s"], "surname": ["ner", "ski", "mont", "rez"]},
    "greek": {"male": ["νης", "ρος", "μος", "λας"], "female": ["να", "λία", "ρα", "νη"], "given": ["νης", "ρος", "να", "ρα"], "surname": ["ίδης", "άκης", "ούλης", "έας"]},
    "cyrillic": {"male": ["н", "р", "слав", "м"], "female": ["на", "лия", "ра", "ся"], "given": ["н", "р", "на", "ра"], "surname": ["нко", "дзе", "рян", "чук"]},
}


def _words(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _draw(digest: Column, place: Column, values: Column, count: int) -> Column:
    """One of ``count`` values, chosen by three hexadecimal digits of the digest."""
    at = (place * 3) % 123 + 1
    return F.element_at(values, (F.conv(digest.substr(at.cast("int"), F.lit(3)), 16, 10).cast("int") % count + 1).cast("int"))


def _rlike(value: Column, pattern: str) -> Column:
    return F.regexp_like(value, F.lit(pattern))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _parts(found: Column) -> tuple[Column, Column, Column]:
    """What stays at the start of a found value, what is replaced, and what stays at its end
    (the top-level domain of an address)."""
    kept, end = F.regexp_extract(found, _KEPT, 0), F.regexp_extract(found, r"@.*(\.\p{L}+)$", 1)
    return kept, found.substr(F.length(kept) + 1, F.length(found) - F.length(kept) - F.length(end)), end


def _kinds(found: Column, names: Column | None = None) -> Column:
    """The separately replaced units of a found value, as structs (kind, normal). A value that is
    one of ``names``, units found elsewhere in the text, is that unit."""
    kept, rest, _ = _parts(found)
    male, female, either = (_rlike(kept, rf"^(?:{'|'.join(t)})\b") for t in (MALE, FEMALE, EITHER))
    words = F.split(rest, " ")
    person = F.transform(
        words,
        lambda w, i: F.struct(F.when(i == F.size(words) - 1, "surname").when(male, "male").when(female, "female").otherwise("given").alias("kind"), F.lower(w).alias("normal")),
    )
    kind = F.when(_rlike(rest, r"^(?:\d{1,3}\.){3}\d{1,3}$"), "address").when(F.contains(rest, F.lit("@")), "mail").otherwise("code")
    normal = F.when(kind == "address", rest).otherwise(F.lower(F.regexp_replace(rest, r"[^\p{L}\p{N}]", "")))
    units = F.when(male | female | either, person).otherwise(F.array(F.struct(kind.alias("kind"), normal.alias("normal"))))
    if names is None:
        return units
    known = F.filter(names, lambda n: n["normal"] == F.lower(found))
    return F.when(F.size(known) > 0, F.slice(known, 1, 1)).otherwise(units)


def _surrogate(kind: Column, normal: Column, turn: Column, key: str) -> Column:
    """The surrogate number ``turn`` of a unit, in normal form."""
    digest = F.sha2(F.concat_ws("\\0", F.lit(key), kind, normal, turn.cast("string")), 512)
    return _with(digest, lambda d: _drawn(d, kind, normal, turn))


def _drawn(digest: Column, kind: Column, normal: Column, turn: Column) -> Column:
    hexadecimal = _rlike(normal, "^[0-9a-f]*$")

    def letter(c: Column, i: Column) -> Column:
        out = F.when(_rlike(c, "[0-9]"), _draw(digest, i, _words([*"0123456789"]), 10)).when(hexadecimal, _draw(digest, i, _words([*"abcdef"]), 6))
        for script, letters in _ALPHABETS.items():
            out = out.when(_rlike(c, script), _draw(digest, i, _words([*letters]), len(letters)))
        return out.otherwise(_draw(digest, i, _words([*_LATIN]), 26))

    def name(script: str) -> Column:
        syllables = _words(_SYLLABLES[script])
        end = F.lit(None).cast("string")
        for gender, endings in _ENDINGS[script].items():
            end = F.when(kind == gender, _draw(digest, F.lit(9), _words(endings), 4)).otherwise(end)
        # later surrogates are longer, so there is always a free one
        return F.concat(F.array_join(F.transform(F.sequence(F.lit(0), turn + 2), lambda i: _draw(digest, i, syllables, 24)), ""), end)

    octets = F.array_join(F.transform(F.array(*[F.lit(i) for i in range(4)]), lambda i: (F.conv(digest.substr((i * 5 + 1).cast("int"), F.lit(5)), 16, 10).cast("int") % 254 + 1).cast("string")), ".")
    return (
        F.when(kind == "address", octets)
        .when(
            kind.isin(*_ENDINGS["latin"]),
            F.when(_rlike(normal, r"\p{IsCyrillic}"), name("cyrillic")).when(_rlike(normal, r"\p{IsGreek}"), name("greek")).otherwise(name("latin")),
        )
        .otherwise(F.array_join(F.transform(F.split(normal, ""), letter), ""))
    )


def _laid_out(rest: Column, letters: Column) -> Column:
    """``letters`` put in the places of the letters and digits of ``rest``, in their case."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def step(done: Column, c: Column) -> Column:
        new = letters.substr(done["next"], F.lit(1))
        new = F.when(c != F.lower(c), F.upper(new)).otherwise(new)
        own = _rlike(c, r"[\p{L}\p{N}]")
        return F.struct(F.concat(done["text"], F.when(own, new).otherwise(c)).alias("text"), (done["next"] + own.cast("int")).alias("next"))

    return F.aggregate(F.split(rest, ""), start, step)["text"]


def _replacement(found: Column, names: Column, turns: Column, key: str) -> Column:
    kept, rest, end = _parts(found)

    def surrogate(unit: Column) -> Column:
        turn = F.coalesce(F.try_element_at(turns, F.concat_ws(":", unit["kind"], unit["normal"])), F.lit(0))
        return F.struct(unit["kind"].alias("kind"), _surrogate(unit["kind"], unit["normal"], turn, key).alias("made"))

    def written(made: Column, rest: Column) -> Column:
        kind, first = made[0]["kind"], made[0]["made"]
        name = F.array_join(F.transform(made, lambda m: F.initcap(m["made"])), " ")
        return (
            F.when(kind == "address", first)
            .when(kind.isin("mail", "code"), _laid_out(rest, first))
            .when(rest == F.upper(rest), F.upper(name))
            .otherwise(name)
        )

    return F.concat(kept, _with(F.transform(_kinds(found, names), surrogate), lambda made: _with(rest, lambda r: written(made, r))), end)


def _later_turns(values: DataFrame, key: str) -> DataFrame:
    """(kind, normal, turn) of the values that cannot have their first surrogate."""
    made = values.select("kind", "normal", F.lit(0).alias("turn"), _surrogate(F.col("kind"), F.col("normal"), F.lit(0), key).alias("made"))
    settled = stored(made, "pii")
    while True:
        real = values.select("kind", F.col("normal").alias("made"), F.lit(True).alias("real"))
        holder = settled.groupBy("kind", "made").agg(F.min("normal").alias("holder"), F.count("*").alias("n"))
        taken = holder.join(real, ["kind", "made"], "left").where("n > 1 OR real").select("kind", "made", F.when(F.isnull("real"), F.col("holder")).alias("holder"))
        taken = stored(taken, "pii")
        if taken.isEmpty():
            return settled.where("turn > 0").select("kind", "normal", "turn")
        turn = (F.col("turn") + F.when(F.col("taken") & ~F.col("normal").eqNullSafe(F.col("holder")), 1).otherwise(0)).alias("turn")
        moved = settled.join(taken.withColumn("taken", F.lit(True)), ["kind", "made"], "left").select("kind", "normal", "made", turn, F.col("turn").alias("was"))
        again = F.when(F.col("turn") == F.col("was"), F.col("made")).otherwise(_surrogate(F.col("kind"), F.col("normal"), F.col("turn"), key))
        settled = stored(moved.select("kind", "normal", "turn", again.alias("made")), "pii")


def _may_hold(text: Column) -> Column:
    """False for texts without any sign of personal data, which the pattern need not read."""
    sign = _rlike(text, "[0-9@=:]")
    for title in TITLES:
        sign = sign | F.contains(text, F.lit(title))
    return sign


def with_surrogates(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every detected value in ``text`` replaced by its surrogate.

    Null texts stay null, texts without personal data stay as they are. A word that is also a
    name in the same text ("Mr. May" and "in May") is replaced as well. The same ``key``
    gives the same surrogates again, apart from those that moved on because of a clash.
    """
    digest, values, turns, names, pattern = (unused(docs, name) for name in ("text_hash", "found_values", "later_turns", "found_names", "name_pattern"))
    found = F.when(_may_hold(F.col(text)), F.regexp_extract_all(F.col(text), F.lit(PATTERN), 0))
    units = (
        docs.select(F.xxhash64(text).alias(digest), F.explode(found).alias("found"))
        .select(digest, F.explode(_kinds(F.col("found"))).alias("unit"))
        .select(digest, "unit.kind", "unit.normal")
        .distinct()
    )
    units = stored(units, "pii")
    later = _later_turns(units.select("kind", "normal").distinct(), key)
    # values that moved on, by the texts they occur in; texts of equal hash may share a map
    by_text = units.join(later, ["kind", "normal"]).groupBy(digest).agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "kind", "normal"), "turn"))).alias(turns)
    )
    marked = docs.withColumns({digest: F.xxhash64(text), values: found}).join(stored(by_text, "pii"), digest, "left")
    # the words of names are looked for again, so that later mentions are found without a title
    people = F.filter(values, lambda v: _rlike(v, f"^{_TITLE}"))
    words = F.flatten(F.transform(people, lambda v: F.split(_parts(v)[1], " ")))
    either_case = F.array_distinct(F.concat(words, F.transform(words, F.upper)))
    mentions = F.concat(F.lit(f"{_OPEN}|(?:"), F.array_join(either_case, "|"), F.lit(r")(?![\p{L}\p{N}]))"))
    marked = marked.withColumn(names, F.array_sort(F.array_distinct(F.flatten(F.transform(people, lambda v: _kinds(v))))))
    marked = marked.withColumn(pattern, F.when(F.size(names) > 0, mentions).otherwise(PATTERN))
    marked = marked.withColumn(values, F.when(F.size(names) > 0, F.regexp_extract_all(F.col(text), F.col(pattern), F.lit(0))).otherwise(F.col(values)))
    no_turns = F.create_map().cast("map<string,int>")
    replaced = F.transform(values, lambda f: _replacement(f, F.col(names), F.coalesce(F.col(turns), no_turns), key))
    between = F.split(F.col(text), F.col(pattern), -1)
    whole = F.array_join(F.zip_with(between, replaced, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return marked.withColumn(text, F.when(F.size(values) > 0, whole).otherwise(F.col(text))).select(*docs.columns)
