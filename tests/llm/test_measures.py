"""Word measures, patterns and distances against plain restatements, on random small texts."""

import collections
import random
import re

import pyarrow as pa

from eodlake.llm import decontamination, personal_data, quality, simhash
from eodlake.llm.words import chunks


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_texts(letters, count, longest, seed):
    source = random.Random(seed)
    return ["".join(source.choice(letters) for _ in range(source.randint(0, longest))) for _ in range(count)]


def plain_measures(text):
    text, words, seen, repeated = text or "", words_of(text), set(), 0
    for line in text.split("\n"):
        if words_of(line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    uses, covered = collections.Counter(windows), set()
    for i, window in enumerate(windows):
        if uses[window] > 1:
            covered.update(range(i, i + 8))
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)]


def test_line_measures():
    texts = random_texts("ab \n\té#| ", 600, 120, 1) + [None, "", "\n", "a\n\na\n", "a", "a"]
    found = []
    for _, words in chunks(pa.array(texts, pa.string()), size=1000):
        found += [list(row) for row in zip(*quality.line_measures(words).values())]
    assert found == [plain_measures(t) for t in texts]


def test_clean_lines_removes_menus_litter_and_boilerplate_only():
    good = "This is an ordinary sentence, as they come."
    text = f"Home | News | Sport | About\n{good}\nAll rights reserved.\nthe&&& of*** and%%% it###\n{good}"
    assert quality.clean_lines(text)[0] == f"{good}\n{good}"
    assert quality.clean_lines(good) == (good, 8, 1, 0)


def test_certain_personal_data_equals_the_plain_patterns():
    for text in random_texts("a1@.+- (9é4", 20_000, 60, 2):
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        octets = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
        want += [("ip", *m.span()) for m in re.finditer(octets, text) if all(int(p) < 256 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
            if 13 <= len(digits) <= 19 and luhn % 10 == 0:
                want.append(("card", *m.span()))
        phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
        want += [("phone", *m.span()) for m in phones if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
        assert [s for s in personal_data.find_personal_data(text) if s[0] in personal_data.CERTAIN] == want


def test_weaker_personal_data_needs_a_checksum_or_context():
    # Invented numbers.
    redact = lambda text: personal_data.redact(text, personal_data.find_personal_data(text))
    assert redact("IBAN GB82 WEST 1234 5698 7654 32 it is") == "IBAN [iban] it is"
    assert redact("IBAN GB83 WEST 1234 5698 7654 32 it is") == "IBAN GB83 WEST 1234 5698 7654 32 it is"
    assert redact("ssn 123-45-6789") == "ssn [ssn]"
    assert redact("part 123-45-6789") == "part 123-45-6789"


def test_account_numbers_end_where_their_country_says_and_context_may_follow():
    # Invented numbers.
    redact = lambda text: personal_data.redact(text, personal_data.find_personal_data(text))
    assert redact("IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX") == "IBAN [iban] BIC COBADEFFXXX"
    assert redact("DE89370400440532013000 GB82 WEST 1234 5698 7654 32 EUR 20") == "[iban] [iban] EUR 20"
    assert redact("123-45-6789 (SSN)") == "[ssn] (SSN)"
    assert redact("030 1234 5678 (phone)") == "[local_phone] (phone)"


def edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_every_item_within_its_edit_budget_is_found():
    source = random.Random(3)
    vocabulary = [f"w{i}" for i in range(12)]
    items = [" ".join(source.choices(vocabulary, k=source.randint(1, 30))) for _ in range(30)] + ["", None]
    texts = []
    for _ in range(200):
        inner = (source.choice(items[:30])).split()
        for _ in range(source.randint(0, 5)):
            inner[source.randrange(len(inner))] = source.choice(vocabulary)
        texts.append(" ".join(source.choices(vocabulary, k=source.randint(0, 30)) + inner))
    prepared = decontamination.prepare_items(list(range(len(items))), items)
    found = {
        (at + hit[0], hit[1]) for at, words in chunks(pa.array(texts), size=2000) for hit in decontamination.find_items(words, prepared)
    }
    assert found == {
        (i, j)
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
        if item and edit_distance(item.split(), text.split()) <= len(item.split()) // decontamination.WORDS_PER_EDIT
    }


def test_any_four_equal_bytes_share_an_index_entry():
    from itertools import combinations

    chosen = [set(p) for p in simhash.index_positions()]
    assert all(any(c <= set(four) for c in chosen) for four in combinations(range(8), 4))
