"""Porter (1980) stems for the published step examples and a few full words."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest

from corpuslab.functions.porter import stem, stem_arrays_udf

CASES = """
caresses caress ponies poni ties ti caress caress cats cat feed feed agreed agre plastered plaster
bled bled motoring motor sing sing conflated conflat troubled troubl sized size hopping hop tanned tan
falling fall hissing hiss fizzed fizz failing fail filing file happy happi sky sky relational relat
conditional condit rational ration valenci valenc hesitanci hesit digitizer digit conformabli conform
radicalli radic differentli differ vileli vile analogousli analog vietnamization vietnam
predication predic operator oper feudalism feudal decisiveness decis hopefulness hope
callousness callous formaliti formal sensitiviti sensit sensibiliti sensibl triplicate triplic
formative form formalize formal electriciti electr electrical electr hopeful hope goodness good
revival reviv allowance allow inference infer airliner airlin gyroscopic gyroscop adjustable adjust
defensible defens irritant irrit replacement replac adjustment adjust dependent depend adoption adopt
homologou homolog communism commun activate activ angulariti angular homologous homolog
effective effect bowdlerize bowdler probate probat rate rate cease ceas controll control roll roll
generalizations gener oscillators oscil
""".split()


@pytest.mark.parametrize("word,expected", list(zip(CASES[::2], CASES[1::2])))
def test_published_examples(word, expected):
    assert stem(word) == expected


def test_non_letter_words_unchanged():
    assert stem("don't") == "don't"
    assert stem("3.50") == "3.50"
    assert stem("") == ""


def test_arrays_of_words_stay_out_of_python_memory():
    words = pa.array([["running", None, "3.50"], None, [], ["ponies"] * 500_000])
    tracemalloc.start()
    stems = stem_arrays_udf.func(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert stems[:3].to_pylist() == [["run", None, "3.50"], None, []]
    assert len(stems[3]) == 500_000 and set(stems[3].as_py()) == {"poni"}
    assert peak < 1_000_000
