"""Secret scan: candidates by pattern, false positives removed by a random forest.

The forest is trained on labelled findings and then becomes one SQL expression,
so scanning is a single pass over the texts without a shuffle.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodim.llm.common import read_table

#: Runs of 16 or more key characters with a digit among them.
KEY_RUN = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]{0,64}[0-9])[A-Za-z0-9+/_=-]{16,}"
#: Any value assigned to a secret-like name: up to the closing quote, or else up to white space or closing punctuation.
#: The short look-behinds come first, as they rule out most places.
ASSIGNED = (r"(?<=[:=>\s\"'])(?<=[:=>]\s{0,4}(?:(?i:bearer|basic)\s)?[\"']?)(?![\s\"'=>]|(?i:bearer|basic)\s)"
            r"(?<=(?i:secret|token|passw|passphrase|pwd|api.?key|access.?key|auth(?!ors?\b)|credential|private.?key)[\w.-]{0,16}"
            r"[\"'\])]{0,3}\s{0,4}(?:[:=]|:=|=>)\s{0,4}(?:(?i:bearer|basic)\s)?[\"']?)"
            r"(?:(?<=\")[^\"\\\n]++(?:\\.[^\"\\\n]*+){0,99}(?=\")|(?<=')[^'\\\n]++(?:\\.[^'\\\n]*+){0,99}(?=')"
            r"|[^\s\"']*[^\s\"',;.)\]}])")
CANDIDATE = f"{ASSIGNED}|{KEY_RUN}"
MASK = "[secret]"

#: Pieces of ordinary words and identifiers that random keys hardly ever contain.
DICTIONARY = ("about", "able", "account", "agent", "and", "article", "build", "chapter", "config", "copy", "data", "date",
              "draft", "environ", "example", "false", "none", "null", "required", "true", "file", "final", "for", "from", "image", "index", "ing", "item", "level", "license", "line",
              "link", "list", "local", "main", "ment", "model", "module", "name", "notes", "number", "order", "page", "part",
              "photo", "placeholder", "plan", "project", "release", "report", "sample", "section", "server", "service",
              "test", "that", "the", "tion", "update", "user", "value", "version", "with", "your")
SECRET_WORDS = r"(?i)(secret|token|passw|pwd|api.?key|access.?key|auth|bearer|credential|private)[^\n]{0,16}$"
PLAIN_WORDS = r"(?i)(sha\d*|md5|commit|checksum|digest|hash|uuid|revision|isbn|card|phone|order|invoice)[^\n]{0,12}$"


def features(value: Column, before: Column, path: Column) -> dict[str, Column]:
    """What the forest sees of a candidate, the 40 characters before it and its document's path."""
    size = F.char_length(value)
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    words = F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")
    return {
        "length": size.cast("double"),
        "transitions": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digits": share("[0-9]"),
        "separators": share("[+/_=-]"),
        "signs": share(r"[^\w\s+/=-]"),
        "spaces": share(r"\s"),
        "reference": value.rlike(r"^(\$[{(]|<|\{\{|[A-Za-z_.]+[(\[])").cast("double"),
        "tight": before.rlike("=$|[\"']$").cast("double"),
        "setting": before.rlike(r"(^|\n)\s*[\w.-]+\s*[:=]\s*[\"']?$").cast("double"),
        "dictionary": 1 - F.char_length(words) / size,
        "assigned": before.rlike("[:=]\\s*[\"']?$").cast("double"),
        "secret_words": before.rlike(SECRET_WORDS).cast("double"),
        "plain_words": before.rlike(PLAIN_WORDS).cast("double"),
        "test_path": F.coalesce(path, F.lit("")).rlike("(?i)test|example|sample|fixture|docs?/").cast("double"),
    }


def example_findings(spark: SparkSession, rows: int = 8000) -> DataFrame:
    """Labelled findings ``value, before, path, secret`` made up by rule; none is a real credential."""
    i = F.col("id")
    digest, other = F.sha2(i.cast("string"), 256), F.sha2(F.concat(F.lit("x"), i), 256)
    pick = lambda *options: F.get(F.array(*map(F.lit, options)), (F.crc32(other) % len(options)).cast("int"))
    key = pick('token = "', 'api_key: ', "password='", "Authorization: Bearer ", 'client_secret="', "ACCESS_KEY=")
    text = pick("the files in ", "see page ", "as of ", "number ", "", "and then ")
    dashed = F.regexp_replace(F.substring(digest, 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    name = F.concat_ws("-", pick(*DICTIONARY[::3]), pick(*DICTIONARY[1::3]), pick(*DICTIONARY[2::3]), F.lit("2"), i % 1000)
    number = F.lpad(F.conv(F.substring(digest, 1, 13), 16, 10), 16, "4")
    letters = F.translate(F.substring(digest, F.lit(1), (6 + i % 7).cast("int")), "0123456789", "ghkmprtvwz")
    mixed = F.concat(F.initcap(F.substring(letters, 1, 5)), i % 90, pick("&", "!", "#x", "$Q", "@"), F.substring(letters, 6, 3))
    short = pick('password = "', "PASSWORD=", "db_pwd='", "passwd=", 'secret: "')
    prose = pick("with the password: ", "It was a secret: ", "as a token: ", "their credentials: ")
    setting = pick("password: ", "db:\n  password: ", "secret: ", "auth_token: ")
    word = pick(*DICTIONARY, "they", "it", "see", "was", "what", "only", "never", "people", "required")
    reference = F.concat(pick("${", "<", "os.environ[", "config.get(", "{{"), word, pick("}", ">", "]", ")"))
    kinds = [
        (letters, short, True), (mixed, short, True), (mixed, pick("password: ", "pwd = ", "secret: "), True),
        (F.concat_ws(" ", letters, F.substring(other, 1, 6), letters), pick('passphrase = "', "password: '"), True),
        (word, prose, False), (word, short, False), (reference, short, False), (reference, prose, False),
        (letters, prose, False), (F.initcap(letters), prose, False), (letters, setting, True), (word, setting, False),
        (reference, setting, False),
        (F.substring(digest, 1, 40), key, True), (F.base64(F.unhex(F.substring(digest, 1, 48))), key, True),
        (digest, key, True), (F.substring(F.base64(F.encode(digest, "utf-8")), 1, 24), key, True),
        (F.substring(digest, 1, 40), pick("commit ", "sha1: ", "revision = "), False),
        (digest, pick("sha256: ", "checksum = ", "digest: "), False), (dashed, pick("uuid: ", "order ", "id "), False),
        (number, text, False), (number, pick("card: ", "phone = ", "invoice "), False), (name, text, False), (name, key, False),
    ]
    kind = i % len(kinds)
    choose = lambda part: reduce(lambda c, k: c.when(kind == k, kinds[k][part] if part < 2 else F.lit(kinds[k][2])),
                                 range(1, len(kinds)), F.when(kind == 0, kinds[0][part] if part < 2 else F.lit(True)))
    return spark.range(rows).select(choose(0).alias("value"), choose(1).alias("before"),
                                    pick("src0", "src7", "src/app.py", "web", "tests/data", "docs/guide").alias("path"),
                                    choose(2).alias("secret"))


def train(findings: DataFrame, trees: int = 15, depth: int = 5) -> list[str]:
    """A forest fitted to ``findings`` (``value, before, path, secret``), one text per tree."""
    columns = features(F.col("value"), F.col("before"), F.col("path"))
    rows = findings.select(*(c.alias(name) for name, c in columns.items()), F.col("secret").cast("double").alias("label"))
    rows = VectorAssembler(inputCols=list(columns), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(rows)
    return [t.toDebugString for t in forest.trees]


def _tree(lines: list[str], values: list[Column]) -> Column:
    """The column for the node that ``lines`` starts with; its lines are used up."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split()[1]))
    feature, bound = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    yes = _tree(lines, values)
    lines.pop(0)
    return F.when(values[int(feature)] <= float(bound), yes).otherwise(_tree(lines, values))


def secrets(text: Column, path: Column, forest: list[str]) -> Column:
    """The distinct values in ``text`` that most trees take for secrets; empty for a null text.

    Every use of a value is judged by the words before it; one secret use is enough.
    """
    text = F.coalesce(text, F.lit(""))
    found = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    uses = F.arrays_zip(F.split(text, CANDIDATE).alias("between"), found.alias("value"))  # the last one has no value

    def placed(uses: Column) -> Column:
        """Each value with the 40 characters before it; seven uses back reach that far."""
        def one(use: Column, i: Column) -> Column:
            earlier = F.slice(uses, F.greatest(i - 6, F.lit(1)), F.least(i, F.lit(7)))
            earlier = F.array_join(F.transform(earlier, lambda x: F.concat(x["between"], x["value"])), "")
            return F.struct(use["value"].alias("value"), F.right(F.concat(earlier, use["between"]), F.lit(40)).alias("before"))
        return F.transform(F.filter(uses, lambda use: use["value"].isNotNull()), one)

    def described(use: Column) -> Column:
        columns = features(use["value"], use["before"], path)
        return F.struct(use["value"].alias("value"), *(c.alias(n) for n, c in columns.items()))

    def is_secret(x: Column) -> Column:
        values = [x[name] for name in features(F.lit(""), F.lit(""), F.lit(""))]
        votes = [_tree(tree.splitlines()[1:], values) for tree in forest]
        return reduce(lambda a, b: a + b, votes) > len(votes) / 2

    # The array around ``uses`` makes it a variable, so a text is split once and not for each use.
    uses = F.flatten(F.transform(F.array(uses), placed))
    return F.array_distinct(F.transform(F.filter(F.transform(uses, described), is_secret), lambda x: x["value"]))


def redact(docs: DataFrame, findings: DataFrame | None = None, text: str = "text", path: str = "source") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask; all rows and other columns stay.

    Where ``docs`` has ``n_chars``, it follows the new text.
    """
    forest = train(findings if findings is not None else example_findings(docs.sparkSession))
    found = F.array_sort(secrets(F.col(text), F.col(path), forest), lambda a, b: F.char_length(b) - F.char_length(a))

    def pattern(value: Column) -> Column:
        """The value itself; a short one only where it isn't part of a longer word."""
        plain = F.regexp_replace(value, r"(\p{Punct})", r"\\$1")
        return F.when(F.char_length(value) >= 16, plain).otherwise(F.concat(F.lit(r"(?<!\w)"), plain, F.lit(r"(?!\w)")))

    never = F.array(F.lit("(?!)"))
    clean = F.regexp_replace(F.col(text), F.array_join(F.concat(never, F.transform(found, pattern)), "|"), F.lit(MASK))
    new = docs.withColumn(text, clean)
    return new.withColumn("n_chars", F.char_length(text).cast("long")) if "n_chars" in docs.columns else new


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and distinct secret: its length, first four characters and digest."""
    docs = read_table(spark, tables_dir, "documents")
    forest = train(example_findings(spark))
    found = docs.select("doc_id", F.explode(secrets(F.col("text"), F.col("source"), forest)).alias("value"))
    return found.select("doc_id", F.char_length("value").alias("length"), F.left("value", F.lit(4)).alias("starts_with"),
                        F.sha2("value", 256).alias("sha256"))
