"""Small synthetic inputs for the text jobs, with hand-computed expected results."""

from pathlib import Path

from tests.support import write_text

INPUTS = {
    "text": ["a b a", "a  B", " b", "c  ", "", "   ", "a\tb c,"],
    "student": ["1,Ann", "2,Bo", "2,Bob", "3,Cy", "10,Di"],
    "record": "1,math,90 1,art,75 2,math,60 2,math,60 4,math,50 01,math,40 10,art,88".split(),
    "lookup": ["1,Ann,x", "2,Bo", "2,Bob", "3,Cy", "3, ", "4", "5,,Eve", "1,", ""],
    "remote": "1,math,90,extra 2,art,75 2,art,75 3,math,60 4,math,50 ,5,,art,88 9".split(),
    "score": [
        *"a,0 b,33 c,34 d,67 e,68 f,99 g,100 h,250 i,-33 j,+7 k,008 l,50, ,12 m,34".split(),
        *["n", "o,1,2", "p,", "", "q,,5"],
    ],
}

EXPECTED_COUNTS = ["\t3", "B\t1", "a\t3", "a\tb\t1", "b\t2", "c\t1", "c,\t1"]

EXPECTED_PAIRS = [
    "1,Ann\t1,art,75",
    "1,Ann\t1,math,90",
    "10,Di\t10,art,88",
    "2,Bo\t2,math,60",
    "2,Bo\t2,math,60",
    "2,Bob\t2,math,60",
    "2,Bob\t2,math,60",
]

EXPECTED_ENRICHED = ["1,Ann,math,90", "2,Bob,art,75", "2,Bob,art,75", "5,Eve,art,88"]

EXPECTED_DESCENDING = (
    "h,250 g,100 f,99 e,68 d,67 l,50, c,34 m,34 b,33 ,12 k,008 j,+7 a,0 i,-33".split()
)


def write_inputs(root: Path) -> Path:
    """Write each input to the file `<root>/<name>/lines`."""
    for name, lines in INPUTS.items():
        write_text(root / name / "lines", lines)
    return root
