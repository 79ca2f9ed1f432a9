"""Line-first cleaning: judge each line, remove the lines that fail, then
reject documents that lose too much of their text."""

import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaosledger.llm.tables import free_name, per_text, read
from chaosledger.llm.words import WORD

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A document is rejected when the removed lines held a larger share of the
# characters in its words.
MAX_LOST = 0.5

SYMBOLS = re.compile(r"[#*$%&|<>]")
SHOUTS = re.compile(r"[!?]{2,}")
SEPARATORS = re.compile(r"(?:^|\s)(?:[|>»·•]|::|->)(?=\s|$)")
# Phrases that belong to a page's frame and not to its content, in English,
# German, French and Spanish.
BOILERPLATE = re.compile(
    r"\b(?:all rights reserved|licensed under|terms of (?:use|service)|privacy policy"
    r"|(?:accept|use) (?:all )?cookies|enable javascript|subscribe to our newsletter"
    r"|share on (?:facebook|twitter)|click here to|powered by"
    r"|alle rechte vorbehalten|lizenziert unter|nutzungsbedingungen|datenschutz(?:erklärung|richtlinie|hinweise)"
    r"|(?:verwendet|verwenden|akzeptieren sie) (?:alle )?cookies|(?:alle )?cookies (?:akzeptieren|zulassen)"
    r"|javascript aktivieren|aktivieren sie javascript|newsletter abonnieren|abonnieren sie unseren newsletter"
    r"|auf (?:facebook|twitter) teilen|klicken sie hier"
    r"|tous droits réservés|sous licence|conditions (?:générales )?d['’]utilisation|politique de confidentialité"
    r"|(?:accepter|acceptez|utilise|utilisons) (?:tous )?(?:les |des )?cookies|activ(?:er|ez) javascript"
    r"|abonnez-vous à notre newsletter|partager sur (?:facebook|twitter)|cliquez ici|propulsé par"
    r"|todos los derechos reservados|bajo (?:la )?licencia|(?:términos|condiciones) (?:de uso|del servicio)"
    r"|política de privacidad|(?:aceptar?|utiliza(?:mos)?|usa(?:mos)?) (?:todas )?(?:las )?cookies"
    r"|(?:active|activar|habilite|habilitar) javascript|suscríb(?:ete|ase) a nuestr(?:o boletín|a newsletter)"
    r"|compartir en (?:facebook|twitter)|ha(?:ga|z) clic aquí|con tecnología de)\b", re.IGNORECASE)
SENTENCE_END = tuple(".!?…:;\"'”’»)]。！？")


def bad_punctuation(line: str, words: list[str]) -> bool:
    """More than one word in four carries a symbol or a run of ! or ?."""
    marks = sum(bool(SYMBOLS.search(w)) for w in words) if SYMBOLS.search(line) else 0
    return 4 * (marks + len(SHOUTS.findall(line))) > len(words)


def navigation(line: str, words: list[str]) -> bool:
    """A list of links: items between separators, or a few words that end no sentence."""
    separators = len(SEPARATORS.findall(line))
    return separators >= 2 and 8 * separators > len(words) or (
        len(words) < 4 and not line.rstrip().endswith(SENTENCE_END))


def boilerplate(line: str, words: list[str]) -> bool:
    """A short line with a phrase of a page's frame."""
    return len(words) < 40 and bool(BOILERPLATE.search(line))


LINE_RULES = (bad_punctuation, navigation, boilerplate)


def clean_lines(text: str) -> str:
    """text without the lines that fail a rule; lines without words stay."""
    kept = []
    for line in text.split("\n"):
        words = WORD.findall(line)
        if not words or not any(rule(line, words) for rule in LINE_RULES):
            kept.append(line)
    return "\n".join(kept)


def judge(text: str | None) -> tuple:
    """Counts of a text, whether the base rules reject it, whether it is kept,
    and what is left of it. Null has no words and stays null.

    A repeated word lies in a window of three words that the text has twice
    or more. A duplicate line has a word and equals an earlier line.
    """
    source = text or ""
    words = WORD.findall(source)
    n = len(words)
    word_chars = sum(map(len, words))
    lines = [x for x in source.split("\n") if WORD.search(x)]
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated, reach = 0, 0
    if len(seen) < len(windows):
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(i, reach)
                reach = i + 3
    base_failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
    cleaned = clean_lines(source)
    left = word_chars if cleaned == source else sum(map(len, WORD.findall(cleaned)))
    kept = not base_failed and word_chars - left <= MAX_LOST * word_chars
    return (n, word_chars, len(SYMBOLS.findall(source)), len(lines) - len(set(lines)), repeated,
            base_failed, kept, None if text is None else cleaned)


FIELDS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
          " n_repeat_words bigint, base_failed boolean, kept boolean")


def line_quality(docs: DataFrame) -> DataFrame:
    """(doc_id, counts, base_failed, kept) for each row of docs."""
    return per_text(docs.select("doc_id", "text"), "text", FIELDS,
                    lambda: lambda text: judge(text)[:-1]).drop("text")


def keep_clean(docs: DataFrame) -> DataFrame:
    """The kept rows of docs with their text cleaned, and n_chars, if there is
    one, counted anew."""
    kept, cleaned = free_name(docs, "kept"), free_name(docs, "cleaned")
    out = per_text(docs, "text", f"`{kept}` boolean, `{cleaned}` string", lambda: lambda text: judge(text)[-2:])
    out = out.filter(F.col(kept)).withColumn("text", F.col(cleaned)).drop(kept, cleaned)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word and line counts and whether the rules keep it."""
    return line_quality(read(spark, folder, "documents"))
