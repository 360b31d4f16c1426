"""End-to-end CLI tests that run jobs on input files and check their outputs and exit codes."""

import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest

import linklex
from linklex.cli import main
from linklex.jobs import suite
from linklex.jobs.stores import CountedLinkStore, WordCountStore
from tests import support
from tests.support import read_output_lines, list_part_files, write_text_file

pytestmark = pytest.mark.usefixtures("spark")

TITLE_INPUTS = "{titles} {out} --stopwords {stopwords} --delimiters {delimiters}"

# Maps each job name to its argument template and expected output lines.
JOBS = {
    "title_count": (
        TITLE_INPUTS,
        ["blue\t3", "film\t1", "fox\t3", "red\t4", "whale\t1", "white\t1", "zebra\t2"],
    ),
    "top_titles": (TITLE_INPUTS + " -n 2", ["fox\t3", "red\t4"]),
    "top_title_statistics": (
        TITLE_INPUTS + " -n 2",
        ["Mean\t3", "Sum\t7", "Min\t3", "Max\t4", "Var\t1"],
    ),
    "top_words": ("{prose} {out} -n 2", ["mail\t1", "cat\t2"]),
    "orphan_pages": ("{links} {out}", ["4", "6"]),
    "top_popular_links": ("{links} {out} -n 2", ["2\t3", "3\t4"]),
    "league_rank_named": (
        "{links} {out} --league {league}",
        ["10\t0", "9\t1", "2\t2", "3\t3"],
    ),
    "league_rank": (
        "{links} {out} --league {league}",
        ["9\t0", "10\t1", "2\t2", "3\t3"],
    ),
}

ALL_JOBS = (
    "all_jobs {out} -n 2 --titles {titles} --stopwords {stopwords} --delimiters {delimiters} "
    "--prose {prose} --league {league} --named-links {links} --named-league {league} --links "
)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def arguments(tmp_path, out):
    contents = {
        "titles": support.TITLES,
        "stopwords": support.STOP_WORDS,
        "delimiters": [support.DELIMITERS],
        "prose": support.PROSE,
        "links": support.DUMP,
        "league": support.LEAGUE,
        "nothing": [],
        "spoilt_links": [*support.DUMP, "77: x"],
    }
    paths = {
        name: write_text_file(tmp_path / f"{name}.txt", lines)
        for name, lines in contents.items()
    }
    return lambda command: [arg.format(out=out, **paths) for arg in command.split()]


@pytest.mark.parametrize("job", JOBS)
def test_job_writes_sorted_output_and_preserves_it_on_rerun(arguments, out, job):
    template, expected = JOBS[job]
    assert main(arguments(f"{job} {template}")) == 0
    assert read_output_lines(out) == expected
    assert len(list_part_files(out)) == 1
    assert (out / "_SUCCESS").exists()

    assert main(arguments(f"{job} {template}")) == (0 if job == "league_rank" else 1)
    assert read_output_lines(out) == expected


@pytest.mark.parametrize("job", ["orphan_pages", "top_popular_links", "league_rank"])
def test_malformed_line_fails_job_unless_dropped(arguments, out, job):
    template, expected = JOBS[job]
    command = f"{job} {template}".replace("{links}", "{spoilt_links}")
    assert main(arguments(command)) == 1
    assert not out.exists()
    assert main(arguments(f"{command} --on-error drop")) == 0
    assert read_output_lines(out) == expected


def test_failed_league_rank_preserves_previous_output(arguments, out):
    assert main(arguments("league_rank {links} {out} --league {league}")) == 0
    assert main(arguments("league_rank {spoilt_links} {out} --league {league}")) == 1
    assert read_output_lines(out) == JOBS["league_rank"][1]


@pytest.mark.parametrize(
    "command",
    [
        "top_words {prose} {out} -n -1",
        "top_words {prose}.missing {out}",
        "top_words",
        "nonsense",
    ],
)
def test_failures_return_exit_code_one(arguments, out, command):
    assert main(arguments(command)) == 1
    assert not out.exists()


@pytest.mark.parametrize(
    "command",
    [
        "top_popular_links {spoilt_links} {out} -n 0",
        "league_rank {spoilt_links} {out} --league {nothing}",
        "league_rank_named {titles} {out} --league {nothing}",
    ],
)
def test_malformed_dump_fails_job_even_when_result_is_empty(arguments, out, command):
    assert main(arguments(command)) == 1
    assert not out.exists()
    assert main(arguments(f"{command} --on-error drop")) == 0
    assert read_output_lines(out) == []


@pytest.mark.parametrize("folders", [(".", "sub/deeper"), ("day=1", "day=2")])
def test_reads_subdirectories_but_skips_temporary_directory(tmp_path, out, folders):
    for folder in (*folders, "_temporary"):
        (tmp_path / "in" / folder).mkdir(parents=True, exist_ok=True)
        write_text_file(tmp_path / "in" / folder / "text", ["cat"])
    assert main(["word_count", str(tmp_path / "in"), str(out)]) == 0
    assert read_output_lines(out) == ["cat\t2"]


@pytest.mark.parametrize(
    ("job", "prefix"), [("title_count", "_"), ("league_rank", ".")]
)
def test_reads_hidden_files_when_passed_explicitly(arguments, out, job, prefix):
    def hide_file(path):
        return str(path.rename(path.with_name(prefix + path.name)))

    argv = arguments(f"{job} {JOBS[job][0]}")
    assert (
        main([hide_file(Path(arg)) if arg.endswith(".txt") else arg for arg in argv])
        == 0
    )
    assert read_output_lines(out) == JOBS[job][1]


def test_applies_conf_and_parts_options(spark, arguments, out):
    options = " --parts 2 --conf linklex.first=a=b -D linklex.second=c"
    assert main(arguments("league_rank {links} {out} --league {league}" + options)) == 0
    assert (
        len(list_part_files(out)) == 2
        and read_output_lines(out) == JOBS["league_rank"][1]
    )
    assert [spark.conf.get(f"linklex.{name}") for name in ("first", "second")] == [
        "a=b",
        "c",
    ]


def test_all_jobs_computes_title_and_link_counts_once(arguments, monkeypatch):
    spies = {
        name: Mock(wraps=getattr(suite, name)) for name in ("title_count", "link_count")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(suite, name, spy)
    for _ in range(2):
        assert main(arguments(ALL_JOBS + "{links}")) == 0
        assert [spy.call_count for spy in spies.values()] == [1, 1]


def test_all_jobs_reruns_only_incomplete_jobs(arguments, out):
    assert main(arguments(ALL_JOBS + "{spoilt_links}")) == 1
    completed_parts = list_part_files(out / "title_count")
    assert completed_parts and not (out / "orphan_pages").exists()
    # Simulate partial output left by a run that was interrupted mid-write.
    (out / "orphan_pages").mkdir()
    write_text_file(out / "orphan_pages" / "part-00000", ["4"])

    assert main(arguments(ALL_JOBS + "{links}")) == 0
    assert list_part_files(out / "title_count") == completed_parts
    for job, (_, expected) in JOBS.items():
        assert read_output_lines(out / job) == expected


@pytest.mark.parametrize(
    ("command", "first_lines"),
    [
        ("word_count {prose} {out}", ["Cat\t1", "cat\t2", "cat's\t1"]),
        ("link_count {links} {out}", ["1\t1", "2\t3", "3\t4"]),
        ("link_count {links} {out} --named", ["1\t1", "10\t1", "2\t3"]),
        (
            "league_links {links} {out} --league {league}",
            ["1: 2 3 3 10", "2: 3 9", "4: 2 3"],
        ),
    ],
)
def test_full_table_jobs_write_expected_output(arguments, out, command, first_lines):
    assert main(arguments(command)) == 0
    assert read_output_lines(out)[:3] == first_lines


def test_computes_top_n_from_saved_counts(arguments, out):
    assert main(arguments("link_count {links} {out}-counts")) == 0
    assert (
        main(arguments("top_saved_counts {out}-counts {out} --key-kind page -n 2")) == 0
    )
    assert read_output_lines(out) == JOBS["top_popular_links"][1]


def test_validated_dump_loads_without_dropping_rows(spark, arguments, out):
    assert main(arguments("validate_dump {spoilt_links} {out}")) == 0
    report = support.rows(spark.read.parquet(str(out / "report")).orderBy("status"))
    assert report == [
        ("spoilt_links.txt", "bad_target", 1, 0),
        ("spoilt_links.txt", "ok", 6, 11),
    ]
    assert main(arguments("load_dump {out}/clean_dump {out}/typed")) == 0
    assert spark.read.parquet(str(out / "typed" / "edges")).count() == 11


def test_merge_word_counts_is_idempotent_per_batch(spark, arguments, out):
    assert main(arguments("word_count {prose} {out}-counts")) == 0
    for batch in ("monday", "tuesday", "monday"):
        assert (
            main(arguments("merge_word_counts {out}-counts {out} --batch " + batch))
            == 0
        )
    assert dict(support.rows(WordCountStore(spark, str(out)).counts()))["cat"] == 4


def test_applies_edits_to_loaded_dump(spark, arguments, out, odd_site):
    assert main(arguments("load_links {links} {out}")) == 0
    assert (
        main(
            ["apply_edits", f"{odd_site}/link_edits.parquet", str(out), "--batch", "1"]
        )
        == 0
    )
    assert main(arguments("load_links {links} {out}")) == 0
    assert main(arguments("load_links {nothing} {out}")) == 1
    counts = dict(support.rows(CountedLinkStore(spark, str(out)).counts()))
    assert counts == {1: 1, 2: 2, 3: 3, 5: 0, 6: 1, 9: 2, 10: 1}


def test_query_writes_result_and_side_outputs(spark, odd_site, out):
    assert main(["query", "link_dump_validation", odd_site, str(out)]) == 0
    assert spark.read.parquet(str(out / "result")).count() > 0
    assert (out / "work" / "quarantine" / "_SUCCESS").exists()


def test_module_entry_point_runs_job(arguments, out):
    command = [
        sys.executable,
        "-m",
        "linklex",
        *arguments("orphan_pages {links} {out}"),
    ]
    subprocess.run(
        command, cwd=Path(linklex.__file__).parents[1], check=True, timeout=600
    )
    assert read_output_lines(out) == ["4", "6"]


@pytest.mark.parametrize(
    ("name", "asked"),
    [
        ("_day=1.txt", "_day=1.txt"),
        ("_day=1.txt", "_day*"),
        ("_notes.txt", "_*.txt"),
        ("_metadata", "_metadata"),
        ("a.txt._COPYING_", "a.txt._COPYING_"),
        ("{a,b}*?\\ 100%.txt", "{a,b}*?\\ 100%.txt"),
        ("10:30.txt", "10:30.txt"),
    ],
)
def test_reads_file_with_special_name_exactly_once(tmp_path, out, name, asked):
    write_text_file(tmp_path / name, ["cat"])
    assert main(["top_words", str(tmp_path / asked), str(out)]) == 0
    assert read_output_lines(out) == ["cat\t1"]


def test_side_input_literal_path_takes_precedence_over_glob(arguments, out):
    league_path = write_text_file(out.with_name("l[1].txt"), support.LEAGUE)
    write_text_file(out.with_name("l1.txt"), ["6"])
    assert main([*arguments("league_rank {links} {out} --league"), league_path]) == 0
    assert read_output_lines(out) == JOBS["league_rank"][1]


def test_subsequent_searches_read_only_the_index(spark, odd_site, tmp_path):
    def run_search(command, source, *options):
        output_path = str(tmp_path / f"{command}-{Path(source).name}")
        assert (
            main(
                [
                    command,
                    source,
                    output_path,
                    "--index",
                    str(tmp_path / "index"),
                    *options,
                ]
            )
            == 0
        )
        return support.rows(spark.read.parquet(output_path).select("search", "page_id"))

    film_query_path, hat_query_path = (
        write_text_file(tmp_path / f"_{word}", [word]) for word in ("FILM", "hat")
    )
    assert run_search("page_search", odd_site, "--searches", film_query_path) == [
        ("FILM", 2)
    ]
    assert run_search(
        "page_search", str(tmp_path / "gone"), "--searches", hat_query_path
    ) == [("hat", 1)]
    assert run_search("search_index", hat_query_path, "-D", "any.key=any value") == [
        ("hat", 1)
    ]


def test_finds_repeated_phrases_and_spelling_corrections_in_text_files(spark, tmp_path):
    prose_path = write_text_file(
        tmp_path / "prose.txt", ["the red fox"] * 10 + ["foxx"]
    )
    for job in ("repeated_phrases", "spelling_corrections"):
        assert main([job, prose_path, str(tmp_path / job)]) == 0
    assert read_output_lines(tmp_path / "repeated_phrases") == ["the red fox\t10"]
    corrections_df = spark.read.parquet(str(tmp_path / "spelling_corrections"))
    assert support.rows(corrections_df) == [("foxx", 1, "fox", 10, 1)]
