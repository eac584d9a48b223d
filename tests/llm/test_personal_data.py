"""Personal data in made-up texts; none of the addresses and numbers is real."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from clinicalflow.llm.personal_data import find_personal_data, learn, personal_data_in_documents, redact, span_list

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def expected(text):
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items()
                    for m in re.finditer(p, text or "") if passes(k, m.group()))


def made_up_texts():
    r = random.Random(8)
    bits = ["a@b.c", "x.y+z@mail-1.example.com_q@w.org", "1.2.3.4.5.6.7.8", "300.1.1.1", "0255.1.1.001", "4111 1111-1111 1111", "4111111111111112",
            "+1 (555) 010-9999", "+12", "+1 23 ((", "++49 30 1234567.", "@", ".", "%", "é", "🙂", "\n", " ", "-", "7", "12--34", "word", "a@b", "5" * 40]
    return ["".join(r.choice(bits) + r.choice(["", " ", "x"]) for _ in range(r.randrange(1, 14))) for _ in range(600)]


def test_strict_spans_equal_plain_search(spark):
    texts = [None, "", "9" * 30_000, "a" * 30_000, "+" + "1(" * 9000, *made_up_texts()]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, strict int")
    found = find_personal_data(docs, learn(docs.limit(0)))
    got = {r.doc_id: r.s for r in found.select("doc_id", span_list(F.col("strict")).alias("s")).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_learns_formats_and_keeps_strict_spans(spark):
    r = random.Random(3)
    number = lambda n: "".join(r.choice("0123456789") for _ in range(n))
    rows = [(i, f"please call +1 ({number(3)}) 555-{number(4)} today, order {number(7)} is late") for i in range(400)]
    rows += [(1000, "please call (212) 555-0100 today"), (1001, "order 1234567 is late")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_personal_data(docs, learn(docs.where("doc_id < 1000")))
    got = {x.doc_id: x for x in found.collect()}
    assert all(len(got[i].strict) == 1 and not got[i].added for i in range(400))
    assert [(x.start, x.stop) for x in got[1000].added] == [(12, 26)] and not got[1001].added
    texts = {x.doc_id: x.text for x in redact(found).collect()}
    assert texts[1000] == "please call [phone] today" and texts[1].startswith("please call [phone] today, order")


def test_finds_loose_forms_that_are_rare_in_the_corpus(spark):
    r = random.Random(6)
    number = lambda n: "".join(r.choice("0123456789") for _ in range(n))
    rows = [(i, "plain words only") for i in range(6000)]
    for i in range(0, 6000, 40):
        rows[i] = (i, f"write to user{i}@mail{i % 7}.example.org or call +1 ({number(3)}) 555-{number(4)} now")
        rows[i + 1] = (i + 1, f"we sent order {number(9)} on 2021-03-{10 + i % 19} to them")
    rows += [(7000, "write to jane.roe (at) mail.example.org today"), (7001, "or call (212) 555-0100 now"), (7002, "it was 2021-03-14 then")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_personal_data(docs, learn(docs))
    texts = {x.doc_id: x.text for x in redact(found).where("doc_id >= 7000").collect()}
    assert texts == {7000: "write to [email] today", 7001: "or call [phone] now", 7002: "it was 2021-03-14 then"}
    assert not found.where("doc_id < 7000 and size(added) > 0").count()


def test_counts_and_digest_of_each_document(spark, tmp_path):
    texts = [None, "no numbers", "1.2.3.4 and 5.6.7.8, card 4111111111111111", "+1 (555) 010-9999 or a@b.c", *made_up_texts()[:100]]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in personal_data_in_documents(spark, str(tmp_path)).collect()}
    spans = [expected(t) for t in texts]
    assert got == {i: (*[len(re.findall(f"{k}:", s)) for k in PATTERNS], hashlib.sha256(s.encode()).hexdigest()) for i, s in enumerate(spans)}
