"""Small hand-built inputs. All names, ids and texts here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from presswork.schemas import SAVED_DOCUMENT

UTC = dt.timezone.utc


def person(first, last, middle=None, rank=1):
    return {"firstname": first, "middlename": middle, "lastname": last, "qualifier": None, "title": None,
            "role": "reported", "organization": "", "rank": rank}


def keyword(value, name="subject", rank=1, major="N"):
    return {"name": name, "value": value, "rank": rank, "major": major}


def doc(_id, payload="monthly/2024-04/r1.json", index=0, fetched=dt.datetime(2024, 5, 1, tzinfo=UTC),
        pub="2024-04-10T10:00:00+0000", section="World", subsection=None, desk="Foreign",
        keywords=(), people=(), headline="Made-up headline", abstract="Made-up abstract", word_count=100):
    row = {f.name: None for f in SAVED_DOCUMENT.fields}
    row.update({
        "payload_id": payload, "doc_index": index, "fetched_at": fetched, "_id": _id, "abstract": abstract,
        "web_url": f"https://news.example/{_id}", "pub_date": pub, "section_name": section,
        "subsection_name": subsection, "news_desk": desk, "word_count": word_count,
        "headline": {"main": headline, "kicker": None, "content_kicker": None, "print_headline": headline,
                     "name": None, "seo": None, "sub": None},
        "keywords": list(keywords) if keywords is not None else None,
        "byline": None if people is None else {"original": "By someone", "organization": None,
                                               "person": list(people)},
    })
    return row


def docs_frame(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in SAVED_DOCUMENT.fields) for r in rows], SAVED_DOCUMENT)
