"""The match warehouse: counters that stay correct as batches of match files arrive.

Tables (views of one database):

* ``config``      -- the ingest ledger, ``file_name, count``;
* ``champions``   -- ``id, name, duo, pick, win, ban, class1, class2``;
* ``items``       -- ``championId, itemId, pick``;
* ``items_names`` -- ``id, name``, the item catalog, written once at bootstrap.

``champions`` mixes two grains, picks per ``(id, name)`` and bans per ``id``,
so it cannot be summed with itself batch after batch: an id with k names
would have its bans counted k times, and an id only banned in one batch would
split into a NULL-name row. Counters are therefore stored at their own grains,
as rows ``kind, id, name, itemId, flagged, rows`` where ``kind`` is ``pick`` (per
id and name; flagged = DUO), ``ban`` (per id; flagged = won), ``item`` (per
champion and item) or ``file`` (lines; flagged = match lines).

A run writes the counters of its batches, one corpus file each, as *deltas*, and
adds them to the *totals* of all batches. If a batch had been counted before, the
totals lose its old deltas. So a run reads its new files, the totals, and the old
deltas of the files it replaces, however many files came before, and any split of
the files into runs gives the one-run result.

Nothing that was written is changed. Each run writes the tables it changes into a
new folder, and ends by adding one row to ``published`` that names the folder of
every table. Readers follow the last such row, so they see tables and ledger of
the same run, and a run that fails at any step leaves everything as it was. One
run at a time may write. Folders that no reader needs any more can be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.operators import counters, menu, suggest
from draftlens.schemas import BATCHES, CHAMPIONS, CLASSES, COUNTER_MATCH, COUNTERS, ITEM_NAMES, ITEMS, LEDGER
from draftlens.sources import corpus
from draftlens.workspace import materialize, read_if_present

TABLES = {"config": LEDGER, "champions": CHAMPIONS, "items": ITEMS, "items_names": ITEM_NAMES}
STORED = TABLES | {"totals": COUNTERS, "batches": BATCHES, "classes": CLASSES}
"""All published tables: those of the database, the totals, the run that last counted each batch, and champion classes."""

DELTAS = "batch string, kind string, id bigint, name string, itemId bigint, flagged bigint, rows bigint, run string"
QUARANTINE = "batch string, file_name string, line_no bigint, reason string, line string, run string"
PUBLISHED = "run string, folders map<string, string>"


class WarehouseExists(RuntimeError):
    """Raised when bootstrap finds any warehouse table already present."""


def parsed_files(lines: DataFrame) -> DataFrame:
    """Every line once, parsed for the counters: ``file_name, line_no, m, ok, rejected``."""
    return corpus.each_once(corpus.parse_lines(lines, COUNTER_MATCH, include_sample=True))


class Warehouse:
    """A warehouse database whose data lies below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    # -- bootstrap ---------------------------------------------------------

    def create(self, classes: DataFrame, item_names: DataFrame) -> None:
        """Create the database and the four tables; fill item names and catalog-only champions.

        Fails, changing nothing, when any of the four tables exists already.
        """
        location = f"{self.root}/db".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{location}'")
        present = [t for t in TABLES if self.spark.catalog.tableExists(f"{self.database}.{t}")]
        if present:
            raise WarehouseExists(f"tables already exist in {self.database}: {', '.join(present)}")
        run, none = self._new_run(), {name: self.spark.createDataFrame([], STORED[name]) for name in ("config", "batches")}
        self._publish(run, items_names=item_names, **none, **self._tables(run, self.spark.createDataFrame([], COUNTERS), classes))
        folder = self.root.replace("`", "``")
        for name, schema in TABLES.items():
            self.spark.sql(
                f"CREATE VIEW `{self.database}`.`{name}` AS SELECT {', '.join(schema.fieldNames())} FROM parquet.`{folder}/tables/{name}`"
                f" WHERE run = (SELECT max_by(folders['{name}'], run) FROM parquet.`{folder}/published`)"
            )

    # -- published tables --------------------------------------------------

    def _published(self) -> tuple[str, dict[str, str]]:
        """The last run that was published, and the run that wrote each table."""
        found = read_if_present(self.spark, f"{self.root}/published", schema=PUBLISHED)
        last = None if found is None else found.orderBy(F.desc("run")).first()
        return ("", {}) if last is None else (last.run, last.folders)

    def _new_run(self) -> str:
        """A name for the next run, greater than those of all published ones."""
        last = self._published()[0]
        return f"run-{int(last.split('-')[1]) + 1 if last else 0:09d}-{uuid.uuid4().hex[:8]}"

    def read(self, name: str) -> DataFrame:
        """A table as published now; later runs do not change it."""
        return self._stored(name, self._published()[1][name])

    def _stored(self, name: str, run: str) -> DataFrame:
        return self.spark.read.schema(STORED[name]).parquet(f"{self.root}/tables/{name}/run={run}")

    def _store(self, run: str, name: str, rows: DataFrame) -> None:
        typed = rows.select([F.col(f.name).cast(f.dataType) for f in STORED[name]])
        typed.write.parquet(f"{self.root}/tables/{name}/run={run}")

    def _publish(self, run: str, **tables: DataFrame | None) -> None:
        """Store the changed tables, except for those the run has stored already (None), and show them to readers in one step."""
        for name, rows in tables.items():
            if rows is not None:
                self._store(run, name, rows)
        folders = self._published()[1] | dict.fromkeys(tables, run)
        self.spark.createDataFrame([(run, folders)], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{self.root}/published")

    def _tables(self, run: str, totals: DataFrame, classes: DataFrame) -> dict[str, DataFrame | None]:
        """The tables that follow from ``totals``, which are stored first and read back."""
        self._store(run, "totals", totals)
        stored = self._stored("totals", run)
        champions = counters.with_classes(counters.counters_from_rows(stored), classes)
        return {"totals": None, "champions": champions, "items": counters.items_from_rows(stored), "classes": classes}

    # -- batches -----------------------------------------------------------

    def _write_deltas(self, run: str, parsed: DataFrame, batch: str | None) -> DataFrame:
        """Write the counters and the rejected lines of the batches in ``parsed``; returns the counters.

        A batch is a corpus file unless ``batch`` names all of ``parsed``, such as a stream's micro-batch.
        """
        named = parsed.withColumn("batch", F.col("file_name") if batch is None else F.lit(batch))
        matches = named.withColumn("m", F.when(F.col("ok"), F.col("m")))
        counters.counter_rows(matches, keys=("batch",), lines=True).write.parquet(f"{self.root}/deltas/run={run}")
        rejected = corpus.rejected_rows(parsed).withColumn("batch", F.col("file_name") if batch is None else F.lit(batch))
        rejected.write.parquet(f"{self.root}/quarantine/run={run}")
        return self._deltas([run])

    def _deltas(self, runs: list[str]) -> DataFrame:
        return self.spark.read.schema(DELTAS).parquet(f"{self.root}/deltas").where(F.col("run").isin(runs))

    def _add(
        self, run: str, deltas: DataFrame, classes: DataFrame | None = None, new: DataFrame | None = None
    ) -> dict[str, DataFrame | None]:
        """The tables after the totals took in ``deltas``, and lost what the same batches had added before.

        ``new`` lists each ``batch`` of the deltas once; without it, the deltas are read again to find them.
        """
        new, known = deltas.select("batch").distinct() if new is None else new, self.read("batches")
        replaced = known.join(new, "batch", "left_semi")
        added = [self.read("totals"), deltas.select(self.read("totals").columns)]
        runs = [r.run for r in replaced.select("run").distinct().collect()]  # one value for each earlier run concerned
        if runs:
            old = self._deltas(runs).join(replaced, ["batch", "run"], "left_semi")
            added.append(old.withColumns({"flagged": -F.col("flagged"), "rows": -F.col("rows")}).select(added[0].columns))
        totals = added[0]
        for rows in added[1:]:
            totals = totals.unionByName(rows)
        batches = known.join(new, "batch", "left_anti").unionByName(new.withColumn("run", F.lit(run)))
        classes = self.read("classes") if classes is None else classes
        return {"batches": batches, **self._tables(run, counters.sum_rows(totals).where("rows != 0"), classes)}

    def merge_parsed(self, parsed: DataFrame, classes: DataFrame, batch: str | None = None) -> None:
        """Merge parsed lines (see :func:`parsed_files`), each file a batch, or all of them the batch named ``batch``."""
        run = self._new_run()
        self._publish(run, **self._add(run, self._write_deltas(run, parsed, batch), classes))

    def merge(self, lines: DataFrame, classes: DataFrame) -> None:
        """Merge every file of ``lines`` as a batch; a file merged before is replaced."""
        files = lines.where(F.col("file_name") != F.lit(corpus.SAMPLE_FILE))
        self.merge_parsed(materialize(parsed_files(files), "parsed_files"), classes)

    def quarantine(self) -> DataFrame:
        """Rejected lines of all batches: ``file_name, line_no, reason, line``."""
        found = read_if_present(self.spark, f"{self.root}/quarantine", schema=QUARANTINE)
        rows = self.spark.createDataFrame([], QUARANTINE) if found is None else found
        return rows.join(self.read("batches"), ["batch", "run"], "left_semi").drop("batch", "run")

    def _stage(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def ingest(self, lines: DataFrame, classes: DataFrame, work: str) -> DataFrame:
        """Ingest every file of ``lines`` that the ledger does not name.

        Returns ``file_name, count`` per new file, ``count`` being its distinct
        match lines. ``work`` is a fresh folder for this run's parsed lines and
        file list: the lines are parsed once and survive a lost executor.
        """
        ledger, run = self.read("config"), self._new_run()
        candidates = lines.where(F.col("file_name") != F.lit(corpus.SAMPLE_FILE))
        parsed = self._stage(parsed_files(candidates.join(ledger.select("file_name"), "file_name", "left_anti")), f"{work}/lines")
        counts = parsed.groupBy("file_name").agg(F.count_if("ok").cast("int").alias("count"))
        new_files = self._stage(counts, f"{work}/new_files")
        batches = new_files.select(F.col("file_name").alias("batch"))
        tables = self._add(run, self._write_deltas(run, parsed, None), classes, batches)
        self._publish(run, config=ledger.unionByName(new_files.select("file_name", "count")), **tables)
        return new_files

    def restore(self, lines: DataFrame, ledger: DataFrame) -> None:
        """Count the files an earlier warehouse already ingested, and take over its ledger.

        ``ledger`` rows (``file_name, count``) are copied as they are; the
        counters come from the files' current lines.
        """
        files = ledger.select("file_name").distinct()
        done = lines.join(files, "file_name", "left_semi").where(F.col("file_name") != F.lit(corpus.SAMPLE_FILE))
        run = self._new_run()
        tables = self._add(run, self._write_deltas(run, materialize(parsed_files(done), "parsed_files"), None))
        self._publish(run, config=self._with_ledger(ledger), **tables)

    def _with_ledger(self, ledger: DataFrame) -> DataFrame:
        return self.read("config").unionByName(ledger.select("file_name", F.col("count").cast("int")))

    def record(self, ledger: DataFrame) -> None:
        """Append ledger rows ``file_name, count`` as they are."""
        self._publish(self._new_run(), config=self._with_ledger(ledger))

    # -- repair ------------------------------------------------------------

    def repair(self, lines: DataFrame, classes: DataFrame, work: str) -> DataFrame:
        """Bring counters and ledger in line with the current ``lines`` of the ledger's files.

        Returns ``file_name, recorded, current, action`` per file of the
        ledger. ``dropped`` files have no lines any more, or are the sample;
        ``kept`` files have one ledger row with the right count; the others are
        ``recounted``. Afterwards the ledger holds one row per file that is not
        dropped, and ``champions`` and ``items`` cover exactly these files,
        whatever the tables held before. Files the ledger does not name stay out.
        ``work`` is a fresh folder.
        """
        run = self._new_run()
        recorded = self.read("config").groupBy("file_name").agg(F.sum("count").alias("recorded"), F.count(F.lit(1)).alias("entries"))
        is_sample = F.col("file_name") == F.lit(corpus.SAMPLE_FILE)
        parsed = self._stage(parsed_files(lines.join(recorded.select("file_name"), "file_name", "left_semi")), f"{work}/lines")
        current = parsed.groupBy("file_name").agg(F.count_if("ok").alias("current"))
        as_recorded = (F.col("entries") == 1) & (F.col("recorded") == F.col("current"))
        action = (
            F.when(F.col("current").isNull() | is_sample, F.lit("dropped"))
            .when(as_recorded, F.lit("kept"))
            .otherwise(F.lit("recounted"))
        )
        found = self._stage(recorded.join(current, "file_name", "left").withColumn("action", action), f"{work}/found")
        deltas = self._write_deltas(run, parsed.where(~is_sample), None)
        self._publish(
            run,
            config=found.where("action != 'dropped'").select("file_name", F.col("current").alias("count")),
            batches=deltas.select("batch", "run").distinct(),
            **self._tables(run, counters.sum_rows(deltas), classes),
        )
        return found.select("file_name", "recorded", F.coalesce("current", F.lit(0)).alias("current"), "action")

    # -- stored results ----------------------------------------------------

    def named_item_counts(self) -> DataFrame:
        """``championId, itemId, pick, item_name`` from the stored tables; NULL for items without a name."""
        names = self.read("items_names").select(F.col("id").alias("itemId"), F.col("name").alias("item_name"))
        return self.read("items").join(names, "itemId", "left").select("championId", "itemId", "pick", "item_name")

    def reports(self, seed: str = suggest.DEFAULT_SEED) -> DataFrame:
        """All report tasks from the stored tables alone (see :func:`menu.all_reports`)."""
        return menu.all_reports(self.read("champions"), self.read("items"), self.read("items_names"), seed)
