"""Syncing targets from re-sent records, and post-load scripts, on made-up tables."""

import pytest
from load_lines import lines_frame

from quayload.operators.constraints import Constraint
from quayload.plans.load import LoadInputs, Loader
from quayload.plans.scripts import parse_script, read_scripts
from quayload.plans.state import new_work_dir
from quayload.plans.sync import sync_tables, unused_numbers
from quayload.spec import spec_from_schema

PEOPLE = "id string, mail string, age int, num bigint"
PETS = "id string, owner string, kind string"
RULES = [
    Constraint("PEOPLE_PK", "people", "P", ("id",)),
    Constraint("PEOPLE_MAIL_UK", "people", "U", ("mail",)),
    Constraint("PEOPLE_NUM_UK", "people", "U", ("num",)),
    Constraint("PEOPLE_AGE_CK", "people", "C", ("age",), condition="age >= 0"),
    Constraint("PETS_PK", "pets", "P", ("id",)),
    Constraint("PETS_OWNER_FK", "pets", "R", ("owner",), parent="people"),
]


def _loader(spark, tmp_path, files, people, pets=(), arrived=None, **kw):
    targets = {}
    for name, rows, schema in (("people", people, PEOPLE), ("pets", pets, PETS)):
        targets[name] = str(tmp_path / name)
        spark.createDataFrame(list(rows), schema).write.parquet(targets[name])
    sequences = spark.createDataFrame([("PEOPLE_SEQ", "PEOPLE", "NUM", 10, 5)], "sequence_name string, table_name string, column_name string, last_number bigint, increment_by bigint")
    inputs = LoadInputs(lines_frame(spark, files, arrived), None, None, sequences, targets)
    specs = {n: spec_from_schema(n, spark.read.parquet(p).schema) for n, p in targets.items()}
    return Loader(spark, inputs, new_work_dir(spark, "test"), specs=specs, constraints=RULES, **kw)


def _table(ld, name):
    return {r["id"]: tuple(r)[1:] for r in ld.existing(name, ld.state.current()).collect()}


def test_newest_record_wins_and_breaches_are_set_aside(spark, tmp_path):
    files = {
        "load/people.csv/a": ["id,mail,num", "1,old@x,", "2,new@x,", "3,same@x,", "4,same@x,15", "5,taken@x,", "6,,", "9,,"],
        "load/people.csv/b": ["id,mail,num", "1,,", "7,seven@x,20", "8,was@x,"],
        "load/pets.csv": ["id,owner", "a,1", "b,3", "c,", "d,nobody", "e,2"],
    }
    people = [("1", "one@x", 30, 3), ("t", "taken@x", 40, 4), ("8", "was@x", 50, 7), ("9", None, -1, 8)]
    ld = _loader(spark, tmp_path, files, people, [("a", "t", "cat"), ("d", "t", "dog")], {"load/people.csv/b": "2024-01-02 00:00:00"})
    got = {(r["table_name"], r["id"]): (r["action"], r["constraint_name"]) for r in sync_tables(ld).collect()}
    assert got == {
        ("people", "1"): ("updated", None),
        ("people", "2"): ("inserted", None),
        ("people", "3"): ("set_aside", "PEOPLE_MAIL_UK"),
        ("people", "4"): ("set_aside", "PEOPLE_MAIL_UK"),
        ("people", "5"): ("set_aside", "PEOPLE_MAIL_UK"),
        ("people", "6"): ("inserted", None),
        ("people", "7"): ("inserted", None),
        ("people", "8"): ("updated", None),
        # The header has no age, so the old row's age stays and still breaks the check.
        ("people", "9"): ("set_aside", "PEOPLE_AGE_CK"),
        ("pets", "a"): ("updated", None),
        ("pets", "b"): ("set_aside", "PETS_OWNER_FK"),
        ("pets", "c"): ("inserted", None),
        ("pets", "d"): ("set_aside", "PETS_OWNER_FK"),
        ("pets", "e"): ("inserted", None),
    }
    after = _table(ld, "people")
    assert after["1"] == (None, 30, 3) and after["8"] == ("was@x", 50, 7) and after["9"] == (None, -1, 8)
    # New rows get numbers of the sequence (15, 20, ...) that no other record has.
    numbers = {after[i][2] for i in ("2", "6")}
    assert after["7"][2] == 20 and len(numbers) == 2 and not numbers & {15, 20} and all(n % 5 == 0 and n > 10 for n in numbers)
    assert ld.state.current().sequences["PEOPLE_SEQ"] >= max(numbers)
    assert _table(ld, "pets") == {"a": ("1", "cat"), "c": (None, None), "d": ("t", "dog"), "e": ("2", None)}
    aside = spark.read.parquet(f"{ld.work_dir}/set_aside/pets").collect()
    assert {(r["id"], r["constraint_name"]) for r in aside} == {("b", "PETS_OWNER_FK"), ("d", "PETS_OWNER_FK")}


def test_cyclic_parents_are_refused(spark, tmp_path):
    ld = _loader(spark, tmp_path, {"load/people.csv": ["id", "1"]}, [])
    ld.constraints = [*RULES, Constraint("SELF_FK", "people", "R", ("mail",), parent="people")]
    with pytest.raises(ValueError, match="cycle"):
        sync_tables(ld)


def test_unused_numbers_skip_taken_ones(spark):
    rows = spark.createDataFrame([(i, None if i % 2 else 100 + i) for i in range(10)], "id int, n bigint")
    used = spark.createDataFrame([(7,), (9,), (9,), (11,), (12,), (2**62,), (None,)], "n bigint")
    out, last = unused_numbers(rows, "n", used, 5, 2, ["id"])
    assert {r["id"]: r["n"] for r in out.collect()} == {0: 100, 2: 102, 4: 104, 6: 106, 8: 108, 1: 13, 3: 15, 5: 17, 7: 19, 9: 21}
    assert last == 21


SCRIPT = """-- Numbers; then 'Urgent' gets a plain code.
UPDATE people SET num = PEOPLE_SEQ.nextval WHERE num IS NULL;
UPDATE people SET mail = 'semi;colon', age = age + 1 WHERE mail = 'x';
/* Back; again */ UPDATE people SET age = age - 1 WHERE age = 8;
commit;
"""


def test_scripts_change_the_whole_candidate(spark, tmp_path):
    folder = tmp_path / "POST"
    folder.mkdir()
    (folder / "people.pst").write_text(SCRIPT)
    (folder / "leads.pst").write_text("UPDATE leads SET status = 'New';")
    files = {"load/people.csv": ["id,mail,age", "1,x,7", "2,y,7", "3,z,8"], "load/pets.csv": ["id,kind", "a,cat"]}
    people = [("8", "x", 1, 3), ("9", "y", 1, 4)]
    ld = _loader(spark, tmp_path, files, people, scripts=read_scripts(spark, str(folder)))
    ld.constraints = [c for c in RULES if c.name != "PEOPLE_MAIL_UK"]
    runs = {r.name: r for r in ld.load_tables()}
    # Row 9 alone is left as it was; row 1's age went up and down again, but its mail and number changed.
    assert (runs["people"].status, runs["people"].script_ran, runs["people"].rows_changed) == ("loaded", True, 4)
    assert (runs["pets"].status, runs["pets"].script_ran, runs["pets"].rows_changed) == ("loaded", False, 0)
    assert _table(ld, "people") == {
        "1": ("semi;colon", 7, 15),
        "2": ("y", 7, 20),
        "3": ("z", 7, 25),
        "8": ("semi;colon", 2, 3),
        "9": ("y", 1, 4),
    }
    assert ld.state.current().sequences == {"PEOPLE_SEQ": 25}


def test_script_counts_changes_of_a_table_that_fails(spark, tmp_path):
    ld = _loader(spark, tmp_path, {"load/people.csv": ["id,age", "1,2"]}, [("9", None, 5, 1)], scripts={"people": parse_script(spark, "people", "UPDATE people SET age = -age")})
    (run,) = ld.load_tables()
    assert (run.status, run.error, run.rows_changed) == ("failed", "PEOPLE_AGE_CK", 2)
    assert _table(ld, "people") == {"9": (None, 5, 1)}


@pytest.mark.parametrize("text", ["DELETE FROM people", "SELECT 1", "UPDATE pets SET kind = 'x'"])
def test_other_statements_are_refused(spark, text):
    with pytest.raises(ValueError):
        parse_script(spark, "people", text)


def test_unknown_columns_and_sequences_are_refused(spark, tmp_path):
    for text in ("UPDATE people SET shoe = 1", "UPDATE people SET num = NO_SEQ.nextval"):
        ld = _loader(spark, tmp_path / str(len(text)), {"load/people.csv": ["id", "1"]}, [], scripts={"people": parse_script(spark, "people", text)})
        with pytest.raises(ValueError):
            ld.load_tables()
