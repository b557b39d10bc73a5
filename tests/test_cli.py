import pytest

from gaugeworks import cli
from gaugeworks.dataset import Dataset
from gaugeworks.operators.devices import cast_export_columns
from gaugeworks.storage.warehouse import Warehouse
from tests.builders import day, line, table


def run_cli(warehouse, *args):
    options = [
        "--warehouse",
        warehouse.root,
        "--database-prefix",
        warehouse.prefix,
        "--retries",
        0,
    ]
    return cli.main([str(arg) for arg in (*options, *args)], warehouse.spark)


@pytest.fixture(scope="module")
def loaded(spark, small_data):
    dataset = Dataset(spark, small_data)
    warehouse = Warehouse.sandbox(spark).adopt(
        dataset.bronze, dataset.silver, dataset.master, dataset.run_log
    )
    warehouse.bronze_master.append(
        cast_export_columns(dataset.exports).withColumnRenamed("row_id", "_row_id")
    )
    return warehouse


@pytest.mark.parametrize("name", cli.REPORTS)
def test_every_report_runs_against_warehouse(loaded, name, capsys):
    assert run_cli(loaded, "report", name) == 0
    assert capsys.readouterr().out.startswith("+--")
