"""License scans with ordered signature rules.

Each rule is a pattern of words with one keyword that must begin a word of the
text before the pattern is tried at all.  A detection that lies inside one of the
same or a higher priority is suppressed: ``cc by nc 4 0`` hides the ``cc by``
in it.  Base phrases are always reported.

Everything is a DataFrame expression: keywords join documents with rules, and
matches get their places from running sums over the text between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.tables import read_corpus

SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

#: Phrases whose labels are always kept: label, keyword, words.
PHRASES = [
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "license", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "license", "mit license"),
]

#: Label, keyword and pattern; a space stands for whatever parts two words.
FAMILIES = """
mit | mit | (?:released|licensed|distributed) under (?:the )?mit(?: license)?
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy
mit-0 | mit | mit no attribution
apache-1.0 | apache | apache license(?: version)? 1 0
apache-1.1 | apache | apache license(?: version)? 1 1
apache-2.0 | apache | apache(?: software)? license(?: version)? 2(?: 0)?
apache-2.0 | apache | apache org licenses license 2 0
bsd | bsd | bsd(?: style)? license
bsd-2-clause | bsd | bsd 2 clause(?: simplified)?(?: license)?
bsd-2-clause | simplified | simplified bsd license
bsd-3-clause | bsd | bsd 3 clause(?: new| revised)?(?: license)?
bsd-3-clause | neither | neither the name of [^\\n]{1,100}? nor the names of its contributors
bsd-4-clause | bsd | (?:original bsd license|bsd 4 clause)
0bsd | bsd | (?:zero clause bsd|0bsd|bsd zero clause)(?: license)?
isc | isc | isc license
isc | distribute | permission to use copy modify and or distribute this software for any purpose
mpl-1.1 | mozilla | mozilla public license(?: version)? 1 1
mpl-2.0 | mozilla | mozilla public license(?: version| v)? ?2(?: 0)?
mpl | mozilla | mozilla public license
epl-1.0 | eclipse | eclipse public license(?: version| v)? ?1(?: 0)?
epl-2.0 | eclipse | eclipse public license(?: version| v)? ?2(?: 0)?
epl | eclipse | eclipse public license
cddl | development | common development and distribution license
cpl-1.0 | common | common public license(?: version)? 1 0
eupl-1.1 | european | european union public licen[cs]e(?: version| v)? ?1 1
eupl-1.2 | european | european union public licen[cs]e(?: version| v)? ?1 2
artistic-1.0 | artistic | artistic license(?: version)? 1 0
artistic-2.0 | artistic | artistic license(?: version)? 2 0
artistic | artistic | artistic license
zlib | zlib | zlib(?: libpng)? license
libpng | libpng | libpng license
boost-1.0 | boost | boost software license(?: version)? 1 0
unlicense | unencumbered | this is free and unencumbered software released into the public domain
unlicense | unlicense | (?:the )?unlicense(?: license)?
wtfpl | fuck | do what the fuck you want to public license
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | commons | creative commons zero(?: v1 0)?(?: universal)?
public-domain | domain | (?:placed in|released into|dedicated to) the public domain
ofl-1.1 | font | sil open font license(?: version)? 1 1
odbl-1.0 | database | open database license(?: odbl)?(?: v1 0)?
odc-by-1.0 | commons | open data commons attribution license
pddl-1.0 | commons | open data commons public domain dedication
python-2.0 | python | (?:python software foundation|psf) license(?: version 2)?
postgresql | postgresql | postgresql license
php-3.01 | php | php license(?: version)? 3 01
ruby | ruby | ruby license
openssl | openssl | openssl license
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
ncsa | ncsa | (?:university of illinois )?ncsa open source license
afl-3.0 | academic | academic free license(?: version| v)? ?3 0
osl-3.0 | software | open software license(?: version| v)? ?3 0
sspl-1.0 | server | server side public license
busl-1.1 | business | business source license(?: 1 1)?
elastic-2.0 | elastic | elastic license 2 0
openrail | openrail | (?:bigscience |creativeml )?open ?rail(?: m)?(?: license)?
proprietary | reserved | all rights reserved
proprietary | proprietary | proprietary and confidential
mit | mit | (?:apache 2 0|apache license 2 0|bsd 3 clause|unlicense|gpl 2 0|gpl 3 0) or mit
mit | merchantability | the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability
apache-2.0 | apache | apache 2 0
mpl-2.0 | mozilla | subject to the terms of the mozilla public license v ?2 0
mpl-2.0 | mozilla | mozilla org mpl 2 0
mpl-1.1 | mozilla | mozilla org mpl 1 1
mpl-1.1 | mpl | mpl 1 1
mpl-2.0 | mpl | mpl 2 0
epl-1.0 | eclipse | eclipse org legal epl v10
epl-2.0 | eclipse | eclipse org legal epl (?:v20|2 0)
edl-1.0 | eclipse | eclipse distribution license(?: version| v)? ?1 0
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | bsd | (?:new|modified|revised|3 clause|three clause) bsd license
bsd-2-clause | bsd | (?:freebsd|2 clause bsd|two clause bsd) license
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
zlib | misrepresented | the origin of this software must not be misrepresented
boost-1.0 | boost | boost org license 1 0
cddl-1.0 | development | common development and distribution license(?: cddl)?(?: version| v)? ?1 0
cddl-1.1 | development | common development and distribution license(?: cddl)?(?: version| v)? ?1 1
unlicense | unlicense | unlicense org
cc0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
ofl-1.1 | ofl | scripts sil org ofl
upl-1.0 | universal | universal permissive license(?: upl)?(?: version| v)? ?1 0
ecl-2.0 | educational | educational community license(?: version| v)? ?2 0
qpl-1.0 | public | q public license(?: version| v)? ?1 0
lppl | latex | latex project public license
cecill-2.1 | cecill | cecill(?: free software)?(?: license)?(?: agreement)?(?: version| v)? ?2 1
cecill | cecill | cecill(?: free software)? license
mulanpsl-2.0 | mulan | mulan (?:psl|permissive software license) ?v?2
zpl-2.1 | zope | zope public license(?: zpl)?(?: version| v)? ?2 1
ipl-1.0 | ibm | ibm public license(?: version| v)? ?1 0
apsl-2.0 | apple | apple public source license(?: version| v)? ?2 0
cpal-1.0 | common | common public attribution license(?: version| v)? ?1 0
w3c | w3c | w3c software(?: notice and| and document)? license
x11 | x11 | x11 license
beerware | beer | beer ?ware license
sleepycat | sleepycat | sleepycat license
vim | vim | vim license
json | evil | the software shall be used for good not evil
blueoak-1.0.0 | blue | blue oak model license(?: version)? 1 0 0
polyform-noncommercial-1.0.0 | polyform | polyform noncommercial license 1 0 0
rpl-1.5 | reciprocal | reciprocal public license(?: version)? 1 5
nposl-3.0 | profit | non profit open software license(?: version)? 3 0
llama | llama | llama (?:2 |3 |3 1 |3 2 |3 3 |4 )?community license
gemma | gemma | gemma terms of use
"""

#: Identifiers that files declare after "SPDX-License-Identifier:".
SPDX = """
0bsd afl-1.1 afl-1.2 afl-2.0 afl-2.1 afl-3.0 apache-1.0 apache-1.1 apache-2.0 apsl-1.0 apsl-1.1 apsl-1.2 apsl-2.0
artistic-1.0 artistic-2.0 beerware blueoak-1.0.0 bsd-1-clause bsd-2-clause bsd-2-clause-patent bsd-3-clause
bsd-3-clause-clear bsd-3-clause-lbnl bsd-4-clause bsl-1.0 busl-1.1 cal-1.0 cc0-1.0 cddl-1.0 cddl-1.1 cecill-1.0
cecill-2.0 cecill-2.1 cecill-b cecill-c cpal-1.0 cpl-1.0 curl ecl-1.0 ecl-2.0 efl-2.0 elastic-2.0 epl-1.0 epl-2.0
eupl-1.0 eupl-1.1 eupl-1.2 fair ftl hpnd icu ijg imagemagick intel ipa ipl-1.0 isc json libpng libpng-2.0 lpl-1.02
lppl-1.0 lppl-1.3a lppl-1.3c miros mit mit-0 mit-cmu mpl-1.0 mpl-1.1 mpl-2.0 mpl-2.0-no-copyleft-exception ms-pl ms-rl
mulanpsl-1.0 mulanpsl-2.0 nasa-1.3 ncsa npl-1.0 npl-1.1 nposl-3.0 ntp odbl-1.0 odc-by-1.0 ofl-1.0 ofl-1.1 oldap-2.8
openssl osl-1.0 osl-2.0 osl-2.1 osl-3.0 parity-7.0.0 pddl-1.0 php-3.0 php-3.01 polyform-noncommercial-1.0.0
polyform-small-business-1.0.0 postgresql psf-2.0 python-2.0 qpl-1.0 rpl-1.1 rpl-1.5 ruby sgi-b-2.0 simpl-2.0 sissl
sleepycat sspl-1.0 tcl unicode-3.0 unicode-dfs-2016 unlicense upl-1.0 vim vsl-1.0 w3c watcom-1.0 wtfpl x11 xnet zlib
zpl-2.0 zpl-2.1
"""
#: Identifiers whose label is another one.
SPDX_LABELS = {"bsl-1.0": "boost-1.0", "psf-2.0": "python-2.0"}
DECLARED = "spdx license identifier"

#: Families whose versions are written alike: label, keyword, words, versions.
GNU = [("gpl", "gnu", "gnu general public license", "1.0 2.0 3.0"),
       ("gpl", "gpl", "gpl", "1.0 2.0 3.0"),
       ("lgpl", "lesser", "gnu lesser general public license", "2.1 3.0"),
       ("lgpl", "library", "gnu library general public license", "2.0"),
       ("lgpl", "lgpl", "lgpl", "2.0 2.1 3.0"),
       ("agpl", "affero", "gnu affero general public license", "3.0"),
       ("agpl", "agpl", "agpl", "3.0"),
       ("gfdl", "documentation", "gnu free documentation license", "1.1 1.2 1.3")]
COMMONS = {"by": "attribution", "by-sa": "attribution share ?alike", "by-nd": "attribution no ?deriv(?:ative)?s",
           "by-nc": "attribution non ?commercial", "by-nc-sa": "attribution non ?commercial share ?alike",
           "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s"}
COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"


def signature_rules() -> list[tuple[str, str, str, int]]:
    """Label, keyword, pattern and priority of every rule; a version outranks its family."""
    rules = []
    for line in FAMILIES.strip().splitlines():
        label, keyword, pattern = line.split(" | ")
        rules.append((label, keyword, pattern, 2 if any(c.isdigit() for c in label) else 1))
    for name in SPDX.split():
        rules.append((SPDX_LABELS.get(name, name), "spdx", f"{DECLARED} {name.replace('-', ' ').replace('.', ' ')}", 3))
    for label, keyword, words, versions in GNU:
        for version in versions.split():
            number = version.removesuffix(".0").replace(".", " ") + ("(?: 0)?" if version.endswith(".0") else "")
            stated = f"{words}(?: version| v)? ?{number}"
            rules += [(f"{label}-{version}", keyword, stated, 2),
                      (f"{label}-{version}-or-later", keyword, f"{stated} or (?:at your option )?(?:any )?later", 3)]
            if words.startswith("gnu"):
                notice = f"{words} as published by the free software foundation (?:either )?version {number} of the license"
                rules += [(f"{label}-{version}", keyword, notice, 2),
                          (f"{label}-{version}-or-later", keyword, f"{notice} or at your option any later version", 3)]
            else:
                declared = f"{DECLARED} {label} {version.replace('.', ' ')}"
                rules += [(f"{label}-{version}", "spdx", f"{declared}(?: only)?", 3),
                          (f"{label}-{version}-or-later", "spdx", f"{declared}(?: or later|\\+)", 3)]
    for kind, name in COMMONS.items():
        short = f"cc {kind.replace('-', ' ')}"
        rules.append((f"cc-{kind}", "cc", short, len(kind) // 3 + 1 if kind != "by" else 1))
        rules.append((f"cc-{kind}", "commons", f"creative commons {name}", 1))
        for version in COMMONS_VERSIONS.split():
            number = version.replace(".", " ")
            rules += [(f"cc-{kind}-{version}", "cc", f"{short} {number}", 3),
                      (f"cc-{kind}-{version}", "commons", f"creative commons {name}(?: license)?(?: version| v)? ?{number}", 3),
                      (f"cc-{kind}-{version}", "creativecommons", f"creativecommons org licenses {kind.replace('-', ' ')} {number}", 3)]
    return [(label, keyword, pattern, min(priority, 3)) for label, keyword, pattern, priority in rules]


def word_pattern(words: str) -> str:
    """A pattern in which each space is a run of separators, between word ends."""
    spaced = words.replace("(?: ", f"(?:{SEPARATOR}+").replace(" ?", f"{SEPARATOR}*").replace(" ", f"{SEPARATOR}+")
    outside = SEPARATOR.replace("[", "[^", 1)
    return f"(?<!{outside})(?:{spaced})(?!{outside})"


def count_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")).cast("long")


def keyword_pattern(keywords: list[str]) -> str:
    """A pattern for the words of a text that begin with a keyword, which is its only group.

    Keywords lie apart by their first letter, so most words are passed over
    after one look.  ``0bsd`` has its keyword behind the zero.
    """
    rest = {}
    for word in sorted(keywords, reverse=True):
        rest.setdefault(word[0], []).append(word[1:])
    return f"(?:^|{SEPARATOR})0?({'|'.join(f'{first}(?:{"|".join(ends)})' for first, ends in rest.items())})"


def rule_table(spark: SparkSession) -> DataFrame:
    """``label, keyword, pattern, priority, base``, one row a rule."""
    rules = [(label, keyword, words, 3, True) for label, keyword, words in PHRASES]
    rules += [(*rule, False) for rule in signature_rules()]
    names = ("label", "keyword", "pattern", "priority", "base")
    rows = [F.struct(*[F.lit(word_pattern(v) if n == "pattern" else v).alias(n) for n, v in zip(names, r)]) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def license_detections(docs: DataFrame) -> DataFrame:
    """Every place in ``docs(doc_id, text_key, text)`` where a rule fits.

    Returns ``doc_id, text_key, label, base, priority, start, end,
    first_word, suppressed``: characters and words count from 0.
    """
    rules = rule_table(docs.sparkSession)
    keywords = sorted({k for _, k, _ in PHRASES} | {r[1] for r in signature_rules()})
    found = F.array_distinct(F.regexp_extract_all("text", F.lit(keyword_pattern(keywords)), F.lit(1)))
    gated = (docs.select("doc_id", "text_key", lower_ascii(F.col("text")).alias("text")).withColumn("keywords", found)
             .where(F.size("keywords") > 0).dropDuplicates(["doc_id", "text_key"]))
    tried = (gated.select("doc_id", "text_key", "text", F.explode("keywords").alias("keyword"))
             .join(F.broadcast(rules), "keyword").where(F.rlike("text", F.col("pattern"))))
    pieces = tried.select(
        "doc_id", "text_key", "label", "base", "priority", "pattern",
        F.posexplode(F.arrays_zip(F.split("text", F.col("pattern"), -1).alias("between"),
                                  F.regexp_extract_all("text", F.col("pattern"), F.lit(0)).alias("match")))
        .alias("k", "piece")).where("piece.match is not null")
    so_far = Window.partitionBy("doc_id", "text_key", "label", "base", "pattern").orderBy("k")
    length, words = F.length("piece.match"), count_words(F.col("piece.match"))
    placed = pieces.select(
        "doc_id", "text_key", "label", "base", "priority",
        (F.sum(F.length("piece.between") + length).over(so_far) - length).alias("start"), length.alias("length"),
        (F.sum(count_words(F.col("piece.between")) + words).over(so_far) - words).alias("first_word"))
    before = (Window.partitionBy("doc_id", "text_key").orderBy("start", F.desc("length"), F.desc("priority"), "label", "base")
              .rowsBetween(Window.unboundedPreceding, -1))
    end = F.col("start") + F.col("length")
    reach = [F.max(F.when(F.col("priority") >= p, end)).over(before) for p in (1, 2, 3)]
    covered = F.coalesce(F.element_at(F.array(*reach), F.col("priority")) >= end, F.lit(False))
    return placed.select("doc_id", "text_key", "label", "base", "priority", "start", end.alias("end"), "first_word",
                         (covered & ~F.col("base")).alias("suppressed"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licenses of every row of ``docs(doc_id, text)``.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``: places of the base phrases with the first words of the
    first and last one, the distinct labels in order, joined by commas, and
    the certainty of the surest detection.  Null and empty texts have no
    words and no licenses: counts of 0, null places, empty labels, score 0.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    base = F.col("base")
    labels = lambda chosen: F.array_join(F.array_sort(F.collect_set(F.when(chosen, F.col("label")))), ",")
    found = license_detections(docs).groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"), labels(base).alias("base_labels"),
        labels(~F.col("suppressed")).alias("labels"), (F.max("priority") / 3).alias("score"))
    counted = docs.select("doc_id", "text_key", count_words(F.col("text")).alias("n_words"))
    return (counted.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
                    F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names."""
    return scan_licenses(read_corpus(spark, tables_dir, "documents"))
