"""Small corpora for the tests. All texts are made up."""

import random

WORDS = {"en": "the of and to in that is was for with on this".split(),
         "de": "der die und das ist nicht mit von auf für eine zu".split()}
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD = [None, "", " \n\t ", "one", "ONE two", "é É ß", "***", "a b c d e f g h i j k l"]


def sentence(rng: random.Random, lang: str = "en", n: int = 40) -> str:
    return " ".join(rng.choice(WORDS[lang]) if rng.random() < 0.5 else
                    "".join(rng.choice("aeioulrstnd") for _ in range(rng.randint(3, 9))) for _ in range(n))


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
