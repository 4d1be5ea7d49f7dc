"""Line-first cleaning of web text.

Lines of navigation entries, of symbols or of shouted words, notices that many
sites carry, and lines that repeat themselves or an earlier line are removed.
So are lists of short lines that end no sentence, such as menus with one entry
to a line.  A document is then rejected if its words are too few or too
repetitive as they came, if hardly any of its lines ends a sentence, or if the
removal took away too much of its text."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from lakeworks.llm.words import column_bytes, ready_for_texts, with_fields
from lakeworks.sources.tables import read_table

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
#: Largest share of a document's words in repeated three-word windows.
MAX_REPEATED = 0.5
#: Largest share of a document's text that line removal may take.
MAX_LOST = 0.3
#: A line needs this many words before its style is judged.
MIN_JUDGED = 4
#: Share of a line's words that make it navigation, symbols or shouting.
MAX_ODD_WORDS = 0.3
#: Characters at a word's edge that no sentence puts there often.
ODD_EDGES = SYMBOLS + b"=~^_@+\\/`{}[]"
_PILED = re.compile(rb"[!?.,;:]{2,}")
#: Ends of sentences, also before a closing quote or bracket.
ENDS = tuple(end.encode() for end in ".!?:;…。！？؟।")
CLOSING = "\"')]”’»".encode()
#: So many lines in a row of under so many words, none ending a sentence, are a list.
LIST_LINES, LIST_WORDS = 5, 5
#: From so many lines on, this share of them must end a sentence.
MIN_LINES, MIN_ENDED = 10, 0.12
#: Notices of web sites, in lines of at most so many words.
NOTICE_WORDS = 25
NOTICES = tuple(notice.encode() for notice in (
    "click here", "subscribe to our", "all rights reserved", "privacy policy", "cookie policy", "terms of use",
    "terms of service", "uses cookies", "use cookies", "use of cookies", "accept cookies", "accept all cookies",
    "enable javascript", "requires javascript", "javascript is disabled", "javascript is required",
    "javascript must be enabled", "skip to content", "skip to main content", "follow us on",
    "hier klicken", "alle rechte vorbehalten", "verwendet cookies", "verwenden cookies",
    "cliquez ici", "tous droits réservés", "utilise des cookies", "utilisons des cookies",
    "haga clic aquí", "todos los derechos reservados", "utiliza cookies", "utilizamos cookies"))
#: Notices only where a line starts with them and ends no sentence.
PROMPTS = (b"read more", b"share this", b"sign up", b"log in", b"subscribe", b"follow us")


def repeated_words(words: list[bytes]) -> int:
    """Words lying in a three-word window that occurs twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def ends_sentence(line: bytes) -> bool:
    return line.rstrip(SPACE + CLOSING).endswith(ENDS)


def line_fault(line: bytes) -> str | None:
    """Why a line is no running text, or None."""
    words = line.split()
    if len(words) <= NOTICE_WORDS:
        lower = line.strip(SPACE).lower()
        if any(notice in lower for notice in NOTICES) or lower.startswith(PROMPTS) and not ends_sentence(line):
            return "notice"
    if len(words) < MIN_JUDGED:
        return None
    most = MAX_ODD_WORDS * len(words)
    if words.count(b"|") + line.count(b" > ") + line.count(b"\xc2\xbb") > most / 2:
        return "navigation"
    if sum(w[-1] in ODD_EDGES or w[0] in ODD_EDGES for w in words) > most:
        return "symbols"
    if line.count(b"!!") > most or len(_PILED.findall(line)) > most:
        return "shouting"
    if repeated_words(words) > MAX_REPEATED * len(words):
        return "repetition"
    return None


def listed_lines(lines: list[bytes]) -> set[int]:
    """Places of the lines that belong to a list; blank lines do not end one."""
    listed, run = set(), []
    for i, line in enumerate([*lines, b"."]):
        if not line.strip(SPACE):
            continue
        if not ends_sentence(line) and len(line.split()) < LIST_WORDS:
            run.append(i)
            continue
        if len(run) >= LIST_LINES:
            listed.update(run)
        run = []
    return listed


def clean_lines(text: bytes) -> tuple[bytes, int]:
    """The text without faulty lines, and the bytes of words removed.  A line
    equal to an earlier one is removed as boilerplate."""
    kept, seen, lost = [], set(), 0
    lines = text.split(b"\n")
    listed = listed_lines(lines)
    for i, line in enumerate(lines):
        if line.strip(SPACE):
            if line in seen or i in listed or line_fault(line):
                lost += len(line)
                continue
            seen.add(line)
        kept.append(line)
    return b"\n".join(kept), lost


def apply_line_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Clean ``text_col`` line by line and judge each document.

    Added columns (existing ones of these names are replaced): of the original
    text ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one) and ``n_repeat_words``
    (long); ``base_failed`` (under 50 words, or more than half of them in
    repeated three-word windows); ``kept``, false if ``base_failed``, if of
    ``MIN_LINES`` lines or more under ``MIN_ENDED`` end a sentence, or if the
    removed lines held more than ``MAX_LOST`` of the text.  A null text stays
    null and, like an empty one, fails.  Repeated rows get equal results."""
    ready_for_texts(docs.sparkSession)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = docs.drop(*counts, "base_failed", "kept")
    schema = with_fields(docs, **dict.fromkeys(counts, "long"), base_failed="boolean", kept="boolean")

    def judge(batches):
        for batch in batches:
            rows, cleaned = [], []
            for text in column_bytes(batch, text_col):
                words = text.split()
                repeats = repeated_words(words)
                packed = b"".join(words)
                lines = [x for x in text.split(b"\n") if x.strip(SPACE)]
                failed = len(words) < MIN_WORDS or repeats > MAX_REPEATED * len(words)
                unended = len(lines) >= MIN_LINES and sum(map(ends_sentence, lines)) < MIN_ENDED * len(lines)
                clean, lost = clean_lines(text)
                cleaned.append(clean)
                rows.append((len(words), len(packed.decode()), len(packed) - len(packed.translate(None, SYMBOLS)),
                             len(lines) - len(set(lines)), repeats, failed,
                             not failed and not unended and lost <= MAX_LOST * len(text)))
            text = batch.column(text_col)
            cleaned = pa.array(cleaned, pa.binary(), mask=text.is_null().to_numpy(zero_copy_only=False))
            columns = list(batch.columns)
            columns[batch.schema.names.index(text_col)] = cleaned.cast(text.type)
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
            results = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(columns + [pa.array(c, k) for c, k in zip(results, kinds)],
                                             schema.names)

    return docs.mapInArrow(judge, schema)


def run_line_rules(spark, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_line_rules(docs).drop("text")
