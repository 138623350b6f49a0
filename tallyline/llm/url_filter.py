"""Judges page addresses by host rules and by a weighted vocabulary.

Rules for hosts and paths decide first.  Every other address is searched once
for all vocabulary terms by an Aho-Corasick automaton: one strict term rejects
it, soft terms only when several different ones occur.  The forms of a word
(singular, plural, feminine) are one term.  A term counts only between characters that are neither letters nor digits, so that ``essex``
does not hold ``sex``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import combining, normalize
from urllib.parse import unquote_plus

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without_accents(text: str) -> str:
    return "".join(c for c in normalize("NFD", text) if not combining(c))


def _spellings(*phrases: str) -> tuple[str, ...]:
    """Each phrase as addresses write it: with any separator or none, with and without accents."""
    plain = {_without_accents(p) for p in phrases}
    return tuple(sorted({p.replace(" ", mark) for p in plain.union(phrases) for mark in (" ", "-", "_", ".", "")}))


def _side_by_side(topics: str, lures: str) -> tuple[str, ...]:
    """Every topic with every lure before or after it; each alone is harmless."""
    pairs = [(t, lure) for t in topics.split() for lure in lures.split()]
    return _spellings(*(f"{a} {b}" for a, b in pairs), *(f"{b} {a}" for a, b in pairs))


# Terms that mark an address as unwanted on their own, in English, French, German and Spanish.
STRICT_ADULT = _spellings(
    *"""bestiality blowjob blowjobs bukkake camgirl camgirls camsex creampie creampies cumshot cumshots deepthroat gangbang
    gangbangs handjob handjobs hardcoresex hentai hotporn livesex milf milfs porn porno pornhub pornos pornstar pornstars pornotube
    sexcam sexcams sexchat sexshop sextape sextapes sextube sexvideo sexvideos shemale shemales threesome threesomes upskirt
    xhamster xnxx xvideos xxx
    pornographique pornographiques salope salopes nichons partouze partouzes
    ficken fickfilme hausfrauensex nutten pornofilm pornofilme sexfilm sexfilme sexkontakte telefonsex titten
    follando folladas mamadas pornografico putas tetonas""".split(),
    *("adult chat", "adult content", "adult dating", "adult film", "adult films", "adult movie", "adult movies", "adult video"),
    *("adult videos", "adults only", "x rated", "film x", "films x", "vidéo x", "vidéos x", "plan cul", "películas x", "videos x"),
)
STRICT_GAMBLING = _side_by_side(
    """baccarat bet bets betting bingo blackjack bookmaker bookmakers casino casinos gamble gambling jackpot jackpots poker roulette
    slots sportsbook sportsbooks glücksspiel gluecksspiel sportwetten spielautomaten wetten apuesta apuestas ruleta tragamonedas
    tragaperras""",
    """bonus bonuses cash free jackpot money online win winner winners winning wins argent gagner gagnant gratuit gratuits
    echtgeld gewinn gewinne gewinnen kostenlos dinero ganar gratis""",
) + _spellings("machine à sous", "machines à sous", "paris sportifs", "jeux d'argent", "jeux d argent", "casino en ligne", "casino en línea")
STRICT_PHARMACY = _side_by_side(
    """cialis kamagra levitra meds phentermine pill pills sildenafil tadalafil tramadol valium viagra xanax pilule pilules potenzmittel
    pastillas""",
    """buy cheap cheapest discount discounted generic order acheter billig billige bestellen kaufen rezeptfrei barata baratas barato
    comprar""",
) + _spellings("diet pills", "weight loss pills", "no prescription", "without prescription", "sans ordonnance", "ohne rezept", "sin receta")
STRICT_SPAM = _spellings(
    *("buy backlinks", "buy followers", "buy likes", "earn money fast", "fake id", "fake ids", "free gift card", "free gift cards"),
    *("free iphone", "get rich quick", "keygen", "keygens", "make money fast", "payday loan", "payday loans", "replica watches", "warez"),
    *("acheter des followers", "argent facile", "argent rapide", "devenir riche", "montres répliques"),
    *("follower kaufen", "kredit ohne schufa", "schnell geld verdienen", "schnell reich werden"),
    *("comprar seguidores", "dinero fácil", "dinero rápido", "hazte rico", "réplicas de relojes"),
)
STRICT_TERMS = STRICT_ADULT + STRICT_GAMBLING + STRICT_PHARMACY + STRICT_SPAM
# Terms that also occur on harmless pages.
SOFT_TERMS = _spellings(
    *"""adult adults amateur amateurs anal ass babe babes bdsm bikini boobs cam cams dating erotic erotica escort escorts fetish
    fetishes girls hot lesbian lesbians lingerie mature naked nude nudes orgy sex sexy strip stripper strippers teen teens webcam webcams
    coquine coquines érotique érotiques libertin libertine nue nues sexe
    bordell erotik erotisch geil geile nackt nackte sexuell
    culo culos desnuda desnudas erótico maduras prostitutas sexo tetas""".split(),
    *"""bet bets betting blackjack bookmaker bookmakers casino casinos gamble gambling jackpot jackpots poker roulette slots sportsbook
    glücksspiel gluecksspiel sportwetten spielautomaten wetten apuestas ruleta tragamonedas tragaperras""".split(),
    *"cialis kamagra levitra pills potenzmittel viagra xanax".split(),
)
SOFT_LIMIT = 2
# Forms of one word that are not told by a plural's ending.
SAME_WORD = (
    *("bet bets betting", "gamble gambling", "bookmaker bookmakers sportsbook sportsbooks", "stripper strippers strip", "nude nudes naked"),
    *("sex sexy sexe sexo sexuell", "cam cams webcam webcams", "erotic erotica erotik erotisch erotique erotiques erotico", "nackt nackte"),
    *("geil geile", "desnuda desnudas nue nues", "glücksspiel gluecksspiel glucksspiel", "coquine coquines", "libertin libertine"),
)


_SAME = {_without_accents(form): forms.split()[0] for forms in SAME_WORD for form in forms.split()}


def base_word(term: str) -> str:
    """One name for all forms and spellings of a term."""
    plain = re.sub(r"[ ._-]", "", _without_accents(term))
    if plain in _SAME:
        return _SAME[plain]
    if len(plain) > 3 and plain.endswith("s") and not plain.endswith("ss"):
        return plain[:-2] if plain.endswith(("ses", "xes", "hes")) else plain[:-1]
    return plain


@dataclass(frozen=True)
class HostRule:
    """Allows or blocks a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str


RULES = (
    HostRule("com", "/", "allow"),
    HostRule("example.com", "/en/", "block"),
    HostRule("www.example.com", "/en/", "allow"),
    HostRule("net", "/es/", "block"),
    HostRule("net", "/fr/", "block"),
)

_ADDRESS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def vocabulary_hits(urls: Column, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS) -> Column:
    """``struct(strict, soft)``: how many different terms of each kind an address holds."""

    @F.pandas_udf("strict int, soft int")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import ahocorasick

        terms = ahocorasick.Automaton()
        for kind, words in ((1, soft), (0, strict)):  # a term in both lists is strict
            for w in words:
                terms.add_word(w, (kind, base_word(w), len(w)))
        terms.make_automaton()

        def hits(url: str | None) -> tuple[int, int]:
            text = unquote_plus(url or "").lower()
            found = {
                (kind, word)
                for end, (kind, word, size) in terms.iter(text)
                if not text[end + 1 : end + 2].isalnum() and not text[: end + 1 - size][-1:].isalnum()
            }
            soft_hits = sum(kind for kind, _ in found)
            return len(found) - soft_hits, soft_hits

        for batch in batches:
            yield pd.DataFrame([hits(u) for u in batch], columns=["strict", "soft"])

    return count(urls)


def judge_urls(pages: DataFrame, rules: tuple[HostRule, ...] = RULES, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """``(page_id, host, path, rule, verdict, strict_hits, soft_hits)`` for every page.

    The longest rule that fits an address decides; ``rule`` shows it, or is
    NULL where the vocabulary decides.  A NULL address, or one without
    ``://``, has an empty host and path and is judged by its terms alone.
    Repeated rows are judged each; an empty table gives an empty result.  Only
    ``page_id`` and ``url`` are read.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, _ADDRESS, 1), _CAPITALS, _CAPITALS.lower())
    p = pages.select("page_id", "url", host.alias("host"), F.regexp_extract(url, _ADDRESS, 2).alias("path"))
    fits = [
        F.when(
            ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    p = p.withColumns({"fit": F.coalesce(*fits), "hits": vocabulary_hits(F.col("url"))})
    rejected = (F.col("hits.strict") > 0) | (F.col("hits.soft") >= soft_limit)
    return p.select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(rejected, "block").otherwise("allow")).alias("verdict"),
        F.col("hits.strict").alias("strict_hits"),
        F.col("hits.soft").alias("soft_hits"),
    )
