"""Replace personal data with surrogates.

Every detected value gets an invented one of the same type and format, made
from a keyed digest of the value: the same value always becomes the same
surrogate (so references stay intact), and different values never share one.
Given names keep their gender, names keep their script, addresses and numbers
keep their layout.  Persons are found by a title, a common given name or the
words around their name; each part of the name is then replaced wherever the
same text has it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.tables import corpus_table, settled

# Given names by gender, in Latin and Cyrillic script.
WOMEN = (
    "Anna Maria Sophie Emma Laura Julia Sarah Elena Lucia Carmen Claire Marie Mary Linda Susan Emily Jane Patricia Jennifer "
    "Elizabeth Barbara Jessica Karen Lisa Nancy Betty Margaret Sandra Ashley Kimberly Donna Michelle Carol Amanda Melissa "
    "Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Helen Alice Olivia Hannah Lucy Katherine Catherine Rachel "
    "Ana Isabel Sofia Valentina Camila Gabriela Paula Marta Rosa Teresa Beatriz Giulia Chiara Francesca Petra Ursula Monika "
    "Sabine Ingrid Astrid Freya Camille Chloe Nathalie Isabelle Katarzyna Agnieszka Magdalena Irina Olga Natalia Svetlana "
    "Tatiana Ekaterina Priya Ananya Aisha Lakshmi Deepa Kavita Sunita Anjali Neha Pooja Divya Fatima Amina Khadija Zainab "
    "Layla Maryam Noor Yasmin Leila Ayse Elif Zeynep Yuki Sakura Yoko Keiko Haruka Akiko Mei Xiu Ngozi Chioma Amara Wanjiru "
    "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Юлия"
).split()
MEN = (
    "John James Peter Paul Thomas Michael David Hans Karl Jean Pierre Luis Carlos Jose Juan Robert William Richard Joseph "
    "Charles Christopher Daniel Matthew Anthony Mark Donald Steven Andrew Kenneth Joshua Kevin Brian George Edward Ronald "
    "Timothy Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory "
    "Alexander Patrick Jack Dennis Henry Oliver Harry Tom Simon Martin Miguel Antonio Manuel Francisco Javier Diego Pedro "
    "Pablo Fernando Rafael Joao Paulo Marco Luca Giovanni Giuseppe Klaus Jürgen Wolfgang Stefan Andreas Matthias Lars Erik "
    "Sven Jan Piotr Tomasz Krzysztof Ivan Sergei Dmitri Vladimir Alexei Nikolai Raj Rahul Amit Sanjay Vijay Arjun Ravi "
    "Suresh Anil Rajesh Vikram Mohammed Muhammad Mohamed Ahmed Ahmad Ali Omar Hassan Hussein Ibrahim Yusuf Khalid Abdullah "
    "Mustafa Mehmet Emre Hiroshi Takeshi Kenji Haruto Satoshi Wei Jun Ming Kwame Kofi Chukwuemeka Emeka Tunde Juma "
    "Иван Пётр Сергей Алексей Дмитрий Александр Андрей Михаил Владимир Николай"
).split()
# Forms of address by gender; a name follows them.
MADAM = ["Mrs", "Ms", "Miss", "Frau", "Mme", "Sra"]
SIR = ["Mr", "Herr", "Monsieur", "Sr"]

_end = r"(?![\p{L}\p{N}_])"
_name = r"\p{Lu}\p{Ll}*(?:['’-]?\p{Lu}\p{Ll}+|['’-]?\p{Ll}{2,}|\p{Ll})++"
_given = "|".join(WOMEN + MEN)
_title = "|".join([*MADAM, *SIR, "Dr", "Prof"])
# What follows the first name of a person: more names and initials, also after a small word.
_more = rf"(?: (?:de|del|della|di|da|dos|la|le|van|von|der|den|ten|bin|ibn|al|el|y)){{0,3}} (?:{_name}|\p{{Lu}}\.)"
# Words next to which a run of names is a person.
_before = "[Nn]ame is|[Nn]ame:|[Nn]amed|Dear|Hi|Hello|Regards,|regards,|Sincerely,|I am|I'm|[Ss]igned|[Cc]ontact|[Ww]ritten by|[Pp]osted by|[Aa]uthor:"
_after = "said|says|told|asked|replied|wrote|writes|explained|added|lives|lived|works|worked|was born|married|died"
# Words that begin a sentence, not a name.
_start = (
    "The|A|An|But|And|Or|So|If|When|While|As|In|On|At|By|For|From|With|To|Of|Then|Yesterday|Today|Later|After|Before|Since|That|This|"
    "These|Those|He|She|It|We|They|You|I|His|Her|Our|My|Your|Their|Not|No|Yes|How|What|Why|Who|Where|Here|There|Now|Also|However|Because|Although"
)
# Words of places and institutions; a run of names with one of them is no person.
_place = (
    "New|North|South|East|West|San|Santa|Los|Las|Saint|City|County|State|States|Kingdom|Republic|Island|Islands|Lake|River|Park|Street|Road|"
    "Avenue|Court|Bank|University|College|School|Church|Hospital|Museum|Airport|Station|Club|Company|Corporation|Corp|Inc|Ltd|Group|Cloud|"
    "Department|Ministry|Office|Council|Committee|Commission|Agency|Association|Institute|Foundation|Center|Centre|Board|Government|House|"
    "Congress|Senate|Parliament|Party|Union|Army|Police|Times|Post|News|Press|Service|Services|Support|Team|Customer|Sales|Help|Desk"
)
#: Persons by their whole names, with titles.  Repeated parts are possessive,
#: as Java would otherwise use its stack for each word of a long run.
PERSONS = (
    rf"(?<![\p{{L}}\p{{N}}_])(?=\p{{Lu}})(?:(?:(?:{_title})\.? )++{_name}(?:{_more})*+|(?:{_given})(?:{_more})++"
    rf"|(?<=\b(?:{_before}) ){_name}(?:{_more})++|(?!(?:{_start}) )(?<!\b[Tt]he ){_name}(?:{_more}){{1,6}}+(?=,? (?:(?:{_after}|\(?aged?)\b|\(?[\p{{L}}\p{{N}}_.+%-]++@)))"
)
#: What counts as personal data.  All forms start where a word does.
PATTERNS = {
    "email": r"[\p{L}\p{N}_.+%-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "address": rf"(?:\d{{1,3}}\.){{3}}\d{{1,3}}(?!\.\d){_end}",
    "number": rf"(?:\d{{4}}[ -]?){{3}}\d{{3,4}}{_end}|\d{{3}}-\d{{2}}-\d{{4}}{_end}",
    "phone": rf"(?=[+(\d])(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)|\d{{2,4}})[ .-]?\d{{3,4}}[ .-]\d{{3,4}}{_end}"
    rf"|(?=\d{{3}}[ .-]\d{{4}}{_end})(?<=\b(?i:call|phone|tel|fax|dial|mobile|text)[.:]? (?:at )?)\d{{3}}[ .-]\d{{4}}{_end}",
    "key": rf"(?=[a-fA-F]{{0,31}}\d)(?:[0-9a-f]{{32,64}}|[0-9A-F]{{32,64}}){_end}|AKIA[0-9A-Z]{{16}}{_end}",
    "account": rf"[A-Z]{{2}}\d{{2}}(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?[A-Z0-9]{{1,3}})?{_end}",
    "secret": r"(?<=[=:\"'] ?)(?<=(?i:password|passwd|token|secret|api_key|apikey) ?[=:] ?[\"']?)[^\s\"']{6,}",
}
#: Every form has one of these marks or is a name of several words.
HINTS = r"[0-9@=:]|\p{Lu}[\p{L}'’-]*\.?(?: \p{Ll}{1,5}){0,3} \p{Lu}"

LATIN = "ba de fi ko lu ma ne pi ro su ta ve wi zo mi ra".split()
CYRILLIC = "ба де фи ко лу ма не пи ро су та ве ви зо ми ра".split()
TRIES = 100


def names_in(text: Column) -> Column:
    """The single names of all persons in a text, as alternatives of a regular
    expression, or null.  A person is later often mentioned by one of them."""
    sure = lambda run: run.rlike(rf"^(?:{_title}|{_given})(?!\p{{L}})") | ~run.rlike(rf"(?<!\p{{L}})(?:{_place})(?!\p{{L}})")
    persons = F.filter(F.regexp_extract_all(text, F.lit(PERSONS), F.lit(0)), sure)
    words = F.flatten(F.transform(persons, lambda person: F.split(person, " ")))
    names = F.filter(words, lambda word: word.rlike(rf"^{_name}$") & ~word.rlike(rf"^(?:{_title})$"))
    return F.nullif(F.array_join(F.sort_array(F.array_distinct(names), asc=False), "|"), F.lit(""))


def personal(names: Column) -> Column:
    """The regular expression for personal data in a text with these names."""
    forms = "|".join(PATTERNS.values())
    known = F.coalesce(F.concat(F.lit("|(?:"), names, F.lit(f"){_end}")), F.lit(""))
    return F.concat(F.lit(rf"(?<![\p{{L}}\p{{N}}_])(?:{forms}"), known, F.lit(")"))


def kind_of(value: Column) -> Column:
    """Which type of personal data a detected value is."""
    kinds = [F.when(value.rlike(rf"^{_name}$"), "name")]
    kinds += [F.when(value.rlike(rf"^(?:{PATTERNS[k]})$"), k) for k in ("email", "address", "number", "phone")]
    return F.coalesce(*kinds, F.lit("other"))


def digits(digest: Column, place: Column, below: int) -> Column:
    """A number under ``below`` from two characters of a hexadecimal digest."""
    pair = F.substring(digest, F.pmod(place * 2, F.lit(126)) + 1, F.lit(2))
    return (F.conv(pair, 16, 10).cast("int") % below).cast("int")


def same_layout(value: Column, kind: Column, digest: Column, fixed: Column) -> Column:
    """``value`` with every digit and letter from place ``fixed`` on replaced
    by one of its kind, up to the last dot of an e-mail address.  Letters
    without case become small ones, and so does every character of a value
    that has neither letters nor digits."""
    pick = lambda letters, i: F.substring(F.lit(letters), digits(digest, i, len(letters)) + 1, F.lit(1))
    hexadecimal = value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")
    low = lambda i: F.when(hexadecimal, pick("abcdef", i)).otherwise(pick("abcdefghijklmnopqrstuvwxyz", i))
    bare = ~value.rlike(r"[\p{L}\p{N}]")
    last = F.when(kind == "email", F.length(F.substring_index(value, ".", -1))).otherwise(0)
    swap = lambda c, i: (
        F.when((i < fixed) | (i >= F.length(value) - last), c)
        .when(c.rlike(r"\p{N}"), pick("0123456789", i))
        .when(c.rlike(r"\p{Lu}"), F.upper(low(i)))
        .when(bare | c.rlike(r"\p{L}"), low(i))
        .otherwise(c)
    )
    return F.array_join(F.transform(F.split(value, ""), swap), "")


def surrogate(value: Column, kind: Column, secret: str, attempt: Column) -> Column:
    """An invented value of the same type; each attempt gives another one."""
    digest = F.sha2(F.concat_ws("\x00", F.lit(secret), kind, value, attempt.cast("string")), 512)
    cyrillic = value.rlike(r"\p{IsCyrillic}")
    parts = F.when(cyrillic, F.array(*map(F.lit, CYRILLIC))).otherwise(F.array(*map(F.lit, LATIN)))
    syllables = F.transform(F.sequence(F.lit(0), F.lit(2) + attempt.cast("int")), lambda i: F.get(parts, digits(digest, i, 16)))
    ending = (
        F.when(value.isin(WOMEN), F.when(cyrillic, "на").otherwise("na"))
        .when(value.isin(MEN), F.when(cyrillic, "н").otherwise("n"))
        .otherwise(F.when(cyrillic, "ский").otherwise("sen"))
    )
    octets = F.concat_ws(".", *[digits(digest, F.lit(i), 256).cast("string") for i in range(4)])
    country = F.when(kind == "phone", F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0))).otherwise(0)
    # short formats run out of forms, so later attempts are longer
    more = F.when(kind.isin("email", "other"), (attempt / 5).cast("int")).otherwise(0)
    longer = F.substring(F.translate(digest, "0123456789", "ghijklmnop"), F.lit(101), more)
    return (
        F.when(kind == "name", F.initcap(F.concat(F.array_join(syllables, ""), ending)))
        .when(kind == "address", octets)
        .otherwise(F.concat(longer, same_layout(value, kind, digest, country)))
    )


def assign_surrogates(values: DataFrame, secret: str) -> DataFrame:
    """One surrogate for each distinct ``value``: ``value``, ``surrogate``.

    A surrogate that another value has, or that is itself a value found in
    the corpus, is a collision: the values concerned try again, all but the
    first of those that share one.  Fails if values are left after many tries,
    which means that a format has hardly more forms than values.
    """
    values = settled(values.select("value").distinct())
    open_, done = values.withColumn("kind", kind_of(F.col("value"))), None
    for attempt in range(TRIES):
        tried = open_.withColumn("surrogate", surrogate(F.col("value"), F.col("kind"), secret, F.lit(attempt)))
        taken = values.select(F.col("value").alias("surrogate"))
        taken = taken if done is None else taken.union(done.select("surrogate"))
        free = tried.join(taken, "surrogate", "left_anti")
        won = settled(free.groupBy("surrogate").agg(F.min("value").alias("value")).select("value", "surrogate"))
        done = won if done is None else settled(done.union(won))
        open_ = settled(open_.join(won, "value", "left_anti"))
        if open_.isEmpty():
            return done
    raise ValueError("too few surrogates of the same format")


def replace_personal(docs: DataFrame, secret: str) -> DataFrame:
    """The texts of ``docs`` with surrogates for personal data.

    Returns ``doc_id``, ``n_replaced`` and ``text``, one row per row of
    ``docs``.  Texts without personal data stay as they are, null texts stay
    null.  Null and repeated ids keep their rows.  The result depends on
    ``secret`` and the values found, not on where they stand.  Other columns
    are not read.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    hinted = texts.where(F.col("text").rlike(HINTS)).select("row", "text", names_in(F.col("text")).alias("names"))
    found = hinted.select("row", "names", F.regexp_extract_all("text", personal(F.col("names")), F.lit(0)).alias("found"))
    found = settled(found.where(F.size("found") > 0).distinct().select("row", "names", F.posexplode("found").alias("place", "value")))
    named = found.join(assign_surrogates(found, secret), "value")
    lists = named.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("new"), F.first("names").alias("names")
    )
    joined = texts.join(lists, "row", "left")
    between = F.split("text", personal(F.col("names")), -1)
    pieces = F.zip_with(between, F.col("new.surrogate"), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return joined.select(
        "doc_id",
        F.when(F.col("new").isNull(), 0).otherwise(F.size("new")).cast("long").alias("n_replaced"),
        F.when(F.col("new").isNull(), F.col("text")).otherwise(F.array_join(pieces, "")).alias("text"),
    )


def corpus_secret(docs: DataFrame) -> str:
    """A key that only holders of all original texts can compute."""
    words = [F.bit_xor(F.xxhash64("doc_id", "text", F.lit(i))).alias(f"w{i}") for i in range(4)]
    return ",".join(map(str, docs.agg(*words).first()))


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` with surrogates for personal data.  The key is the
    session's setting ``spark.retailscope.surrogates.key``.  Without one it
    comes from the texts themselves: the same corpus then gets the same
    surrogates, but another corpus gets other ones."""
    docs = corpus_table(spark, data_dir, "documents")
    return replace_personal(docs, spark.conf.get("spark.retailscope.surrogates.key", None) or corpus_secret(docs))
