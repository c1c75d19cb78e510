import re
from collections import Counter

from epiframe.llm.quality import clean_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {k + d for k, w in enumerate(windows) if seen[w] > 1 for d in range(3)}
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_word_statistics_match_plain_python(documents, odd_texts):
    rows = clean_lines(documents(odd_texts)).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == expected(r.text), r.doc_id
        assert not (r.kept and r.base_failed)


def test_failing_lines_go_and_documents_that_lose_much_are_rejected(documents):
    prose = " ".join(f"word{k}" for k in range(60)) + "."
    menu = "Home | News | Sport | Contact | About"
    rows = {r.doc_id: r for r in clean_lines(documents([
        prose, f"{menu}\n{prose}\n\nWe accept cookies, see our privacy policy.", "\n".join([menu] * 9 + [prose]),
        " ".join(f"SHOUT{k}!!" for k in range(60)), prose[:-1],
    ])).collect()}
    assert rows[10].kept and rows[10].clean_text == prose
    assert rows[13].kept and rows[13].clean_text == f"{prose}\n"
    assert not rows[16].kept and not rows[19].kept and not rows[22].kept


def test_clean_prose_of_every_script_is_kept(documents):
    """Made-up prose of 60 different words in every script, six to a sentence and a line."""
    scripts = {
        "Hindi": ("कखगघचछजझ", "।"), "Bengali": ("কখগঘচছজঝ", "।"), "Urdu": ("ابپتجچحخ", "۔"), "Armenian": ("աբգդեզէը", "։"),
        "Amharic": ("ሀለሐመሠረሰሸ", "።"), "Burmese": ("ကခဂဃငစဆဇ", "။"), "Khmer": ("កខគឃងចឆជ", "។"), "Tibetan": ("ཀཁགངཅཆཇཉ", "།"),
        "Thai": ("กขคงจฉชซ", ""), "Lao": ("ກຂຄງຈສຊຍ", ""), "Japanese": ("あいうえおかきく", "。」"), "Santali": ("ᱚᱛᱜᱝᱞᱟᱠᱡ", "᱾"),
    }
    texts = []
    for letters, mark in scripts.values():
        words = [letters[k // 8] + letters[k % 8] + letters[0] for k in range(60)]
        texts.append("\n".join(" ".join(words[k : k + 6]) + mark for k in range(0, 60, 6)))
    rows = sorted(clean_lines(documents(texts)).collect(), key=lambda r: r.doc_id)
    assert [name for name, r in zip(scripts, rows, strict=True) if not r.kept or r.clean_text != r.text] == []


def test_empty_table(documents):
    assert clean_lines(documents(["x"]).limit(0)).collect() == []
