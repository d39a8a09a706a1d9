"""A synthetic seed dataset of labelled URLs, for corpora that have no URL labels.

All hosts use reserved example domains. Both classes share the same host and path patterns, so only
topic words distinguish them. Unknown names and partial matches of a blocked word are labelled as
allowed.
"""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# The topics of sites to block: gambling, pills, adult content, spam, advertising, piracy and scams.
BLOCKED_TOPICS = """
    casino poker slots jackpot bets betting roulette blackjack lottery bingo sportsbook
    pills viagra cialis cheap-meds steroids no-prescription
    adult porn xxx escort camgirls hookup
    spam link-farm clickbait backlinks buy-followers
    ads adserver tracker popunder
    warez keygen torrent cracked
    payday-loans replica free-money win-prize get-rich
""".split()
# The topics of sites to allow. The last line holds hard negatives that resemble blocked topics.
ALLOWED_TOPICS = """
    news library museum science recipes garden travel history weather school university journal wiki
    docs forum health music theatre research nature city sports books maps learning the-herald
    national northern other-things station zeitung nachrichten bibliothek cuisine voyage musee
    noticias escuela ciencia free-software window farming clicker
    alphabets caterpillar threads adulation spanish trackwork pokeweed jackets cassini richmond
""".split()

_SUBDOMAINS = ("", "", "www.", "m.", "blog.", "shop.", "cdn2.", "en.")
_DOMAINS = ("example.com", "example.net", "example.org", "example", "test")
_PATH_PREFIXES = (
    "",
    "en/",
    "de/",
    "fr/",
    "es/",
    "2024/05/",
    "p/",
    "articles/",
    "index.php/",
)
_PATH_SUFFIXES = ("", "/", ".html", ".php")
_SYLLABLE_ONSETS = [
    "",
    *"bcdfghjklmnprstvwz",
    *"bl br ch cr gr nd pl sch sh sp st th tr wh".split(),
]
_SYLLABLE_RIMES = [
    *"aeiou",
    *"an ar as ed el en er es in ing ion is on or ou un".split(),
]
_URLS_PER_TOPIC = 24
# Topics this short also occur inside harmless words, so they only count as standalone words.
_BENIGN_WORD_LETTERS = 4


def generate_seed_urls(spark: SparkSession) -> DataFrame:
    """Generate a deterministic dataset of about 4,500 (`url`, `blocked`) rows."""
    rng = random.Random(0)

    def generate_name() -> str:
        if rng.random() < 0.25:
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 8)))
        syllables = range(rng.randint(1, 3))
        return "".join(
            rng.choice(_SYLLABLE_ONSETS) + rng.choice(_SYLLABLE_RIMES)
            for _ in syllables
        )

    def generate_hard_negative(topic: str) -> str:
        affix_length = rng.randint(3, max(len(topic) - 1, _BENIGN_WORD_LETTERS))
        return rng.choice(
            [
                topic[:affix_length] + generate_name(),
                generate_name() + topic[-affix_length:],
            ]
        )

    def generate_url(topic: str) -> str:
        parts = rng.sample(
            [
                topic,
                rng.choice(
                    [generate_name(), generate_name(), str(rng.randrange(999)), ""]
                ),
            ],
            2,
        )
        separator = (
            rng.choice(("-", "-", "")) if len(topic) > _BENIGN_WORD_LETTERS else "-"
        )
        site = separator.join(filter(None, parts))
        page = ""
        if rng.random() < 0.25:
            site, page = generate_name(), site + rng.choice("/-")
        host = f"{rng.choice(_SUBDOMAINS)}{site}.{rng.choice(_DOMAINS)}"
        path = f"{rng.choice(_PATH_PREFIXES)}{page}{rng.randrange(10_000)}{rng.choice(_PATH_SUFFIXES)}"
        return f"https://{host}/{path if page or rng.random() < 0.8 else ''}"

    topics = (BLOCKED_TOPICS + ALLOWED_TOPICS) * _URLS_PER_TOPIC + [
        generate_name() for _ in range(50 * _URLS_PER_TOPIC)
    ]
    topics += map(generate_hard_negative, BLOCKED_TOPICS * _URLS_PER_TOPIC)
    blocked = [topic in BLOCKED_TOPICS for topic in topics]
    return spark.createDataFrame(
        pa.table({"url": list(map(generate_url, topics)), "blocked": blocked})
    )
