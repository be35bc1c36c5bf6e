"""Word splitting and scoring of the subword classifier, on made-up texts."""

import re
import string
from collections import Counter

import pytest

from wardlens.llm.subwords import Settings, SubwordModel, text_words

TEXTS = [
    "The ward, the WARD and 2nd_ward's beds", "", None, "nan None NaN null NA", "".join(map(chr, range(128))) * 2, "12 _ 3\x1c4", "Straße İstanbul ΣΑΣ ² Ⅷ 北京",
    "the Ward", string.ascii_letters + "\x00" + string.ascii_uppercase,
]


def test_words_are_runs_of_letters_whatever_the_script():
    for text in TEXTS:
        assert list(text_words(text).items()) == list(Counter(re.findall(r"[^\W\d_]+", (text or "").lower())).items())


@pytest.mark.parametrize("telling", [0, 2])
def test_scores_do_not_depend_on_the_other_texts(telling):
    bags = [text_words(t) for t in TEXTS]
    model = SubwordModel.fit(bags, [i % 2 for i in range(len(bags))], Settings(classes=2, rows=1 << 12, telling=telling))
    together = model.probabilities(bags)
    alone = [SubwordModel(model.settings, model.table, model.bias).probabilities([b])[0] for b in bags]
    assert together.tolist() == [p.tolist() for p in alone]
    assert model.probabilities([]).shape == (0, 2)


def test_texts_scored_together_look_up_a_shared_word_once():
    class Noted(dict):
        asked = Counter()

        def __getitem__(self, word):
            self.asked[word] += 1
            return super().__getitem__(word)

    bags = [text_words("the ward is full"), text_words("the ward is empty"), text_words("the end")]
    model = SubwordModel.fit(bags, [0, 1, 0], Settings(classes=2, rows=1 << 12))
    model._number = Noted()
    model.probabilities(bags)
    assert set(Noted.asked.values()) == {1} and len(Noted.asked) == 6
