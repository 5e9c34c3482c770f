"""Labelled findings for the secret scanner. Every credential here is made up from hash values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Contexts of real findings; {hex}, {upper}, {mixed}, {digits}, {letters} and {caps} stand for random characters.
SECRETS = (
    'token = "{hex40}"', "password={hex18}", "AKIA{upper16}", "api_key: {mixed32}", "secret {mixed40}", 'auth_token="{hex32}"',
    "export KEY={mixed24}", "ghp_{mixed36}", "passwd: {mixed16}", "Bearer {mixed40}",
    "AWS_SECRET_ACCESS_KEY={mixed40}", '{"access_token":"{hex32}"}', "https://www.example.com/cb?token={mixed24}",
    "password={letters6}{digits1}", "secret: {letters8}", "passphrase={letters7}-{letters5}-{letters6}", 'PASSWORD = "{mixed8}"', "password: {mixed7}!", "AKIA{caps16}",
    "postgres://admin:{mixed16}@db.example.com", "mysql://app:{letters8}{digits2}@localhost/shop", "redis://:{hex32}@cache.example.com",
)
#: Contexts that a scanner reports by mistake.
OTHERS = (
    "commit {hex40}", "sha256 {hex32}{hex32}", "card {digits16}", "id {hex8}-{digits4}-{digits4}-{hex12}", "/usr/share/files/report-{digits8}.txt",
    "order {digits18}", "https://www.example.com/pages/{digits8}", "checksum={hex32}", "first.last{digits2}@mail.example.com", "example-test-file-{digits4}",
    "{digits16}", "phone-list-update-{digits8}",
    "oauth{digits1}_client_token=none", '{"order_id":"{digits16}"}', "https://www.example.com/cb?page={digits12}",
    "password: required", "token=null", 'secret: "string"', "password=your-password", "tokens: {digits3}", "key={digits2}", "key=lambda", "token: str", "password = config.password",
    "password: the",
    "getNodeBy{Word}{digits1}AndReturn{Word}{digits1}", "set{Word}For{Word}{digits2}Items", "{Word}{Word}Test{digits1}", "read_{word}_from_{word}_v{digits1}", "http://localhost:{digits4}",
)
#: Words that names in code are made of.
NAME_WORDS = ("element", "value", "order", "customer", "index", "column", "buffer", "window", "request", "response", "matrix", "account", "style", "handler", "stream", "parser")


def labelled_findings(spark: SparkSession, each: int = 60) -> DataFrame:
    """``text``, ``path`` and ``label`` (1: a secret), ``each`` rows for every context."""
    forms = [(form, label) for label, group in ((1, SECRETS), (0, OTHERS)) for form in group]
    kinds = F.array(*(F.struct(F.lit(form).alias("form"), F.lit(label).alias("label")) for form, label in forms))
    rows = spark.range(each * len(forms)).select("id", F.get(kinds, (F.col("id") % len(forms)).cast("int")).alias("kind")).select("id", "kind.*")
    seed = F.concat("form", F.col("id").cast("string"))
    hexes = F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("b")), 256))
    mixed = F.regexp_replace(F.concat(F.base64(F.unhex(hexes)), F.base64(F.unhex(F.reverse(hexes)))), "[+/=]", "")
    letters = F.translate(hexes, "0123456789", "tnrsoilumy")
    text = F.col("form")
    # Names in code: each {word} or {Word} is another word than the one before.
    names = F.array(*map(F.lit, NAME_WORDS))
    for turn in range(max(form.lower().count("{word}") for form, _ in forms)):
        word = F.get(names, F.pmod(F.hash("form", "id", F.lit(turn)), F.lit(len(NAME_WORDS))))
        own = F.when(F.substring(F.regexp_extract(text, r"\{[Ww]ord\}", 0), 2, 1) == "W", F.initcap(word)).otherwise(word)
        text = F.regexp_replace(text, F.lit(r"^(.*?)\{[Ww]ord\}"), F.concat(F.lit("$1"), own))
    for name, source in (
        ("hex", hexes), ("mixed", mixed), ("upper", F.upper(mixed)), ("digits", F.translate(hexes, "abcdef", "123456")), ("letters", letters), ("caps", F.upper(letters)),
    ):
        for size in sorted({int(s.split("}")[0]) for form, _ in forms for s in form.split("{" + name)[1:]}):
            text = F.replace(text, F.lit(f"{{{name}{size}}}"), F.substring(source, 3, size))
    around = [F.element_at(F.array(*map(F.lit, ("the", "of it", "then", "", "les", "over"))), F.pmod(F.hash("form", "id", F.lit(k)), F.lit(6)).cast("int") + 1) for k in (1, 2)]
    path = F.when(F.pmod("id", F.lit(5)) == 0, "docs").otherwise("src")
    return rows.select(F.concat_ws(" ", around[0], text, around[1]).alias("text"), path.alias("path"), "label")
