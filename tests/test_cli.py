from datetime import date
from decimal import Decimal

from slopeledger import cli
from slopeledger.functions.seasons import Season
from slopeledger.jobs import discover_jobs
from tests.support import tables as t
from tests.support.tables import collect_sorted_rows


def test_jobs_are_exposed_as_subcommands_with_parameters_as_options():
    parser = cli.build_parser()

    overdue_args = parser.parse_args(["overdue_rentals", "in", "--as-of", "2024-02-01"])
    scorecard_args = parser.parse_args(
        ["store_season_scorecard", "in", "--seasons", "2021"]
    )

    assert all(name in parser.format_help() for name in discover_jobs())
    assert overdue_args.as_of == date(2024, 2, 1)
    assert scorecard_args.seasons == [Season.starting(2021)]


def test_job_reads_upstream_output_and_publishes_result(
    source_of, output, tmp_path, capsys
):
    source = source_of(
        equipment=[t.item(1)],
        rentals=[t.rental(1)],
        rental_lines=[t.line(1, 1)],
        change_requests=t.make_change_requests(
            ("SET_PRICE", dict(equipment_id=1, new_price=Decimal(3)))
        ),
    )
    repriced_path = str(tmp_path / "repriced")

    cli.main(["apply_price_changes", source, repriced_path])
    cli.main(["rental_averages", source, output.path, "--after", repriced_path])

    assert collect_sorted_rows(output.latest().read("result")) == [(5, 50)]
    assert "50.000000" in capsys.readouterr().out
