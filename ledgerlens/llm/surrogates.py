"""Personal data replaced by keyed surrogates.

Every detected entity gets a stand-in of its own type and format: digits stay
digits, a valid card number stays valid, a woman's name in Cyrillic stays one.
The stand-in follows from a secret key, so an entity has the same one in every
text and however it is written.  Stand-ins are checked against one another and
against the entities of the corpus: of two that meet, one is drawn again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.tables import documents, few_at_once, mark_possible, stored

# Key of the ready-made job; whoever publishes its output passes a secret one.
EXAMPLE_KEY = b"replace this key"

EMAIL = re.compile(r"[\w.%+'-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
SECRET = re.compile(r"""(?i:\b(?:token|secret|passw(?:or)?d|api[_ -]?key|access[_ -]?key|private[_ -]?key)\b["']?\s*[:=]\s*["']?)([^\s"',;]{8,})""")
BARE_SECRET = re.compile(r"(?<!\w)(?:AKIA[0-9A-Z]{16}|gh[pousr]_\w{30,}|sk-[\w-]{20,}|(?=[A-Fa-f]*\d)(?:[0-9a-f]{32,}|[0-9A-F]{32,}))(?!\w)")
NUMBERS = re.compile(
    r"(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<card>(?<![\w+])\d(?:[ -]?\d){12,18}(?!\w))"
    r"|(?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)"
    r"|(?<!\w)(?:\(\d{3}\) ?|\d{3}[-.])\d{3}[-.]\d{4}(?!\w))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))")
# Forms of address that announce a name, by gender; n tells none.
TITLES = {
    "f": ("Mrs", "Ms", "Miss", "Lady", "Frau", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Señorita", "Sra", "Srta", "Doña",
          "Dra", "г-жа", "госпожа", "Госпожа", "Κυρία", "Κα"),
    "m": ("Mr", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "г-н", "господин", "Господин", "Κύριος", "Κύριε"),
    "n": ("Dr", "Prof", "Professor", "Professorin", "Doctor", "Doktor", "Mx", "доктор", "Доктор", "профессор", "Профессор", "Δρ"),
}
_GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
# Given names, which announce the family name after them.  Names that are
# also common words or places are left out.
GIVEN_NAMES = {
    "f": """Agnes Alice Alicia Amanda Amélie Ana Andrea Angela Anita Anja Anke Ann Anna Anne Annette Antonia Barbara Beatriz Birgit Brigitte
        Camille Carla Carmen Carolina Caroline Catherine Céline Chloé Christina Christine Claire Claudia Cristina Deborah Diana Elena
        Elisabeth Elizabeth Emily Emma Eva Fatima Françoise Gabriele Hannah Heike Helen Helena Inés Ingrid Isabel Isabelle Jana Jane Janet
        Jennifer Jessica Joanna Julia Julie Karen Karin Katharina Katherine Kathrin Laura Lena Linda Lisa Lotte Lucía Manon Margaret Maria
        Marie Marta Martina María Mary Melissa Michelle Monika Mónica Nancy Natalia Nathalie Nicole Nina Olga Patricia Paula Petra Pilar
        Rachel Rebecca Renate Rosa Sabine Sandra Sara Sarah Silvia Sofia Sofía Sophie Stefanie Stephanie Susan Susanne Sylvie Teresa Ursula
        Valérie Véronique Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Анастасия Юлия Людмила Марина Μαρία Ελένη
        Αικατερίνη Βασιλική Σοφία Άννα""",
    "m": """Adam Ahmed Alain Alejandro Alexander Alfonso Ali Andreas Andrew Anthony Antoine Antonio Benjamin Bernd Bernard Brian Carlos
        Charles Christian Christoph Christopher Daniel David Diego Dieter Dmitri Donald Edward Emmanuel Enrique Eric Felix Fernando Francisco
        François Frédéric Gary George Georg Gerhard Günter Guillaume Hans Heinz Henri Henry Hugo Ivan Jacques Jan Javier Jean Jeffrey Jens
        Jesús Joachim John Jonas Jonathan Jorge Joseph José Juan Jürgen Kai Karl Kenneth Kevin Klaus Lars Laurent Louis Luis Lukas Manuel
        Marcel Markus Martin Matthew Matthias Max Michael Michel Miguel Mohammed Nicolas Nikolai Oliver Olivier Pablo Pascal Patrick Paul
        Pedro Peter Philip Philippe Pierre Rafael Ralf Raúl Richard Robert Ronald Sebastian Sergio Stefan Stephen Steven Sven Thomas Thierry
        Timothy Tobias Uwe Walter Werner William Wolfgang Александр Алексей Андрей Борис Владимир Дмитрий Иван Игорь Михаил Николай Олег
        Павел Пётр Сергей Юрий Γιώργος Δημήτρης Κώστας Νίκος Γιάννης""",
}
_GIVEN = {name: gender for gender, names in GIVEN_NAMES.items() for name in names.split()}
WORD = r"[^\W\d_][\w’'-]+"
PARTICLES = set("van von der den del de da di du dos la le".split())
# A word of a name, with initials and particles before it.
_PART = rf"(?: (?:{'|'.join(sorted(PARTICLES))})(?!\w)| [^\W\d_]\.)*+ {WORD}"
PERSON = re.compile(rf"(?<!\w)({'|'.join(_GENDER)})(?!\w)\.?((?:{_PART}){{1,3}})")
CAPITALISED = re.compile(r"\b[A-ZÀ-ÞΆ-ΫЀ-Я]\w+")
# Words before a name at the beginning of a letter, and before one on a line of its own at the end.
GREETINGS = set("Dear Hi Hello Hey Liebe Lieber Hallo Cher Chère Bonjour Querido Querida Estimado Estimada Hola Дорогой Дорогая Уважаемый "
                "Уважаемая Αγαπητέ Αγαπητή".split())
CLOSINGS = ("egards", "incerely", "ours truly", "Grüßen", "Grüße", "ordialement", "aludos", "tentamente", "уважением", "εκτίμηση")
GREETING = re.compile(rf"(?<!\w)(?:{'|'.join(sorted(GREETINGS))})((?:{_PART}){{1,2}})(?=\s*[,!:\n])")
CLOSING = re.compile(rf"(?:{'|'.join(CLOSINGS)}),?[ \t]*\n\s*({WORD}(?:{_PART}){{0,2}})[ \t]*(?=\n|\Z)")
# What stands there without being a name.
NO_NAMES = set(
    "All Colleague Colleagues Customer Customers Everybody Everyone Folks Friend Friends Guest Hiring Madam Manager Member Members Our Reader "
    "Readers Sirs Support Team The There User World Your Alle Freunde Ihr Ihre Kollegen Kunde Kunden Kundin Leser Welt Zusammen Client "
    "Clients Monde Amigo Amigos Cliente Clientes Equipo Mundo Друзья Коллеги Мир".split()) | _GENDER.keys()

# Letters that names are made of in each script, and endings by gender.
SCRIPTS = {
    "latin": ("bdfglmnrstv", "aeiou", {"f": "a", "m": "n", "n": "s"}),
    "cyrillic": ("бвгдлмнрст", "аеиоу", {"f": "а", "m": "н", "n": "к"}),
    "greek": ("βγδλμνρστ", "αειο", {"f": "α", "m": "ς", "n": "ν"}),
}


def _detect(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of what the patterns find, overlaps included."""
    if "@" in text:
        yield from ((*m.span(), "email") for m in EMAIL.finditer(text))
    if re.search("[0-9]", text):
        yield from ((*m.span(), "secret") for m in BARE_SECRET.finditer(text))
        yield from ((*m.span(), m.lastgroup) for m in NUMBERS.finditer(text))
    if "=" in text or ":" in text:
        yield from ((*m.span(1), "secret") for m in SECRET.finditer(text))
    for word, kind in _names(text).items():
        yield from ((*m.span(), kind) for m in re.finditer(rf"(?<!\w){re.escape(word)}(?!\w)", text))


def _names(text: str) -> dict[str, str]:
    """The words of the names that the text announces somewhere, with their
    kinds; they count wherever they stand in it."""
    names: dict[str, str] = {}

    def add(found: str, gender: str = "n", least: int = 1, but: Collection[str] = ()) -> None:
        words: list[str] = []
        for word in re.findall(r"\w[\w’'-]*", found):
            if word[0].isupper():
                if len(word) > 1 and word not in but:
                    words.append(re.sub(r"(?:[’']s|[’'-]+)$", "", word))
            elif word not in PARTICLES or not _GIVEN.keys() >= set(words):
                break
        if len(words) >= least:
            gender = gender if gender != "n" else next((_GIVEN[w] for w in words if w in _GIVEN), "n")
            names.update((w, f"name {gender} {script_of(w)}") for w in words if w not in names)

    if any(title in text for title in _GENDER):
        for m in PERSON.finditer(text):
            add(m[2], _GENDER[m[1]])
    capitalised = set(CAPITALISED.findall(text))
    if given := sorted(capitalised & _GIVEN.keys()):
        for m in re.finditer(rf"(?<!\w)({'|'.join(given)})(?!\w)(?:-{WORD})?(?:{_PART}){{1,2}}", text):
            add(m[0], _GIVEN[m[1]], least=2)
    if capitalised & GREETINGS:
        for m in GREETING.finditer(text):
            add(m[1], but=NO_NAMES)
    if any(closing in text for closing in CLOSINGS):
        for m in CLOSING.finditer(text):
            add(m[1], but=NO_NAMES)
    return names


def script_of(word: str) -> str:
    return "cyrillic" if "\u0400" <= word[0] <= "\u052f" else "greek" if "\u0370" <= word[0] <= "\u03ff" else "latin"


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and canonical form of the entities of a text; of two
    that overlap the earlier, then the longer one counts."""
    found, last = [], 0
    for begin, end, kind in sorted(set(_detect(text)), key=lambda e: (e[0], -e[1], e[2])):
        if begin >= last:
            found.append((begin, end, kind, canonical(kind, text[begin:end])))
            last = end
    return found


def canonical(kind: str, mention: str) -> str:
    """What mentions of one entity have in common."""
    if kind in ("card", "phone", "ssn", "iban"):
        return "".join(filter(str.isalnum, mention)).upper()
    return mention if kind in ("secret", "ip") else mention.lower()


def _luhn(digits: str) -> int:
    """Luhn sum of a number, modulo 10."""
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10


def surrogate(kind: str, entity: str, key: bytes, attempt: int = 0) -> str:
    """The canonical form of an entity's stand-in."""
    stream = int.from_bytes(blake2b(f"{kind}\0{entity}\0{attempt}".encode(), key=key, digest_size=64).digest())

    def draw(choices: str) -> str:
        nonlocal stream
        if stream < len(choices):
            stream = int.from_bytes(blake2b(f"{kind}\0{entity}\0{attempt}\0{len(out)}".encode(), key=key, digest_size=64).digest())
        stream, k = divmod(stream, len(choices))
        return choices[k]

    def like(char: str) -> str:
        if char.isdigit():
            return draw("0123456789")
        if char.isalpha():
            letters = "abcdef" if is_hex else "abcdefghijklmnopqrstuvwxyz"
            return draw(letters.upper() if char.isupper() else letters)
        return char

    out: list[str] = []
    is_hex = kind == "secret" and re.fullmatch("[0-9a-f]+|[0-9A-F]+", entity) is not None
    if kind.startswith("name"):
        _, gender, script = kind.split()
        consonants, vowels, endings = SCRIPTS[script]
        for _ in range(3 + attempt):  # names drawn again are longer, so they never run out
            out += draw(consonants), draw(vowels)
        return "".join(out) [:-1] + (endings["f"] if gender == "f" else draw(vowels) + endings["m"])
    if kind == "ip":
        return ".".join(str(1 + int("".join(draw("0123456789") for _ in range(6))) % 254) for _ in range(4))
    if kind == "email":
        for char in entity.partition("@")[0]:
            out.append(like(char))
        return "".join(out) + "@" + "".join(draw("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) + ".example"
    if kind == "secret" and sum(map(str.isalnum, entity)) < 8:
        # Too few letters and digits to tell many secrets apart by them alone.
        return "".join(draw("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(12))
    kept = {"iban": 2, "phone": 1}.get(kind, 0)
    for char in entity[kept:]:
        out.append(like(char))
    made = entity[:kept] + "".join(out)
    if kind == "card" and _luhn(entity) == 0:
        made = made[:-1] + str(-_luhn(made[:-1] + "0") % 10)
    if kind == "iban":
        number = "".join(str(int(c, 36)) for c in made[4:] + made[:2] + "00")
        made = f"{made[:2]}{98 - int(number) % 97:02d}{made[4:]}"
    return made


def write_like(mention: str, made: str, kind: str) -> str:
    """A stand-in in the form in which the entity was written."""
    if kind in ("card", "phone", "ssn", "iban"):
        chars = iter(made)
        return "".join(next(chars) if c.isalnum() else c for c in mention)
    if kind.startswith("name"):
        return made.upper() if mention.isupper() and len(mention) > 1 else made.capitalize()
    return made.upper() if kind == "email" and mention.isupper() else made


def replace_entities(text: str, key: bytes, attempts: dict[tuple[str, str], int]) -> tuple[str, list[str]]:
    """The text with stand-ins, and the kinds of what was replaced."""
    parts, last, kinds = [], 0, []
    for begin, end, kind, entity in find_entities(text):
        made = surrogate(kind, entity, key, attempts.get((kind, entity), 0))
        parts += text[last:begin], write_like(text[begin:end], made, kind)
        last = end
        kinds.append(kind.partition(" ")[0])
    return "".join(parts) + text[last:], kinds


def mentions(docs: DataFrame) -> DataFrame:
    """The distinct entities of every row of ``docs`` (doc_id, text)."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_once(batches):
            rows, kinds, entities = [], [], []
            for k, text in enumerate(batch.column(1).to_pylist()):
                for kind, entity in {e[2:] for e in find_entities(text or "")}:
                    rows.append(k)
                    kinds.append(kind)
                    entities.append(entity)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(kinds, pa.string()), pa.array(entities, pa.string())],
                ["doc_id", "kind", "entity"])

    return docs.mapInArrow(found, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, kind string, entity string")


def settle(entities: DataFrame, key: bytes) -> DataFrame:
    """``entities`` (kind, entity) whose first stand-in was taken, with the
    ``attempt`` that gave one of their own.

    A form belongs to the entity of the corpus that looks like it, else to
    the first entity that drew it; every other entity draws again."""
    @F.udf("string")
    def draw(kind, entity, attempt):
        return surrogate(kind, entity, key, attempt)

    state = stored(entities.withColumn("attempt", F.lit(0)).withColumn("made", draw("kind", "entity", "attempt")), "surrogates")
    while True:
        own = state.select("kind", F.col("entity").alias("made"), F.lit(0).alias("drawn"), F.col("entity"))
        owners = own.unionByName(state.select("kind", "made", F.lit(1).alias("drawn"), "entity")).groupBy("kind", "made").agg(
            F.min(F.struct("drawn", "entity")).alias("owner"), F.count(F.lit(1)).alias("n")).filter("n > 1")
        lost = state.join(owners, ["kind", "made"]).filter("owner.drawn = 0 OR owner.entity != entity").select("kind", "entity")
        lost = stored(lost, "taken")
        if lost.isEmpty():
            return state.filter("attempt > 0").select("kind", "entity", "attempt")
        again = state.join(lost.withColumn("lost", F.lit(1)), ["kind", "entity"], "left")
        again = again.withColumn("attempt", F.col("attempt") + F.coalesce("lost", F.lit(0)))
        state = stored(again.select("kind", "entity", "attempt", F.when(F.col("lost").isNull(), F.col("made"))
                                    .otherwise(draw("kind", "entity", "attempt")).alias("made")), "surrogates")


def pseudonymise(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text",
                 kinds_col: str = "replaced") -> DataFrame:
    """``docs`` with personal data replaced in ``text_col`` and a column with
    the kinds of the replaced entities in order.

    Null texts stay null and texts without entities stay as they are.
    Repeated rows are treated alike.  Other columns are kept."""
    redrawn = settle(stored(mentions(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))),
                            "mentions").select("kind", "entity").distinct(), key)
    names = docs.columns
    where = names.index(text_col)
    schema = T.StructType([*docs.schema.fields, T.StructField(kinds_col, T.ArrayType(T.StringType()))])

    def writer(redrawn_at: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in few_at_once(batches):
                extra = batch.column(redrawn_at).to_pylist() if redrawn_at is not None else [None] * len(batch)
                out = [(None, []) if text is None else
                       replace_entities(text, key, {(e["kind"], e["entity"]): e["attempt"] for e in more or ()})
                       for text, more in zip(batch.column(where).to_pylist(), extra, strict=True)]
                columns = batch.columns[:len(names)]
                columns[where] = pa.array([o[0] for o in out], pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array([o[1] for o in out], pa.list_(pa.string()))], schema.names)
        return replaced

    if redrawn.isEmpty():
        return docs.mapInArrow(writer(None), schema)
    # Few entities draw twice: only the rows that mention one are joined with them.
    rows = mentions(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")))
    lists = stored(rows.join(redrawn, ["kind", "entity"]).groupBy(F.col("doc_id").alias(id_col))
                       .agg(F.collect_set(F.struct("kind", "entity", "attempt")).alias("_redrawn")), "redrawn")
    marked = mark_possible(docs, lists, [id_col], "_maybe")
    clear = marked.filter("NOT _maybe").drop("_maybe").mapInArrow(writer(None), schema)
    rest = marked.filter("_maybe").drop("_maybe").join(lists, id_col, "left").select(*names, "_redrawn")
    return clear.unionByName(rest.mapInArrow(writer(len(names)), schema))


def mask_documents(docs: DataFrame, key: bytes = EXAMPLE_KEY) -> DataFrame:
    """``docs`` with surrogates in the texts and ``n_chars`` to match."""
    masked = pseudonymise(docs, key, kinds_col="_replaced")
    return masked.withColumn("n_chars", F.when(F.size("_replaced") > 0, F.length("text")).otherwise(F.col("n_chars"))
                             .cast(docs.schema["n_chars"].dataType)).drop("_replaced")


def surrogates_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with surrogates, how many and of which kinds."""
    masked = pseudonymise(documents(spark, root).select("doc_id", "text"), EXAMPLE_KEY)
    return masked.select("doc_id", "text", F.size("replaced").cast("long").alias("n_replaced"), "replaced")
