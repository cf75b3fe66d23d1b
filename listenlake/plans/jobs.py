"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

A data folder holds one Parquet dataset per table:

- ``listen_events``          the event lake as the ingest stream wrote it
- ``topic_messages``         an archive of raw topic records
- ``lake_files``             the object listing of the lake bucket
- ``stored_recommendations`` the recommendations published by the last model run

Reading jobs are lazy: they return the planned DataFrame and the caller acts
on it.  Jobs that publish data write into a fresh folder under the session's
shared checkpoint root and return what they read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.operators import churn, evaluate, marts, newcomers, quality, recommend, reports, similar, staging
from listenlake.operators.offsets import lost_offsets
from listenlake.plans import upkeep
from listenlake.session import checkpoint_root, table_path, use_utc, work_dir
from listenlake.sources import catalog, compaction
from listenlake.sources.files import files_in_folder
from listenlake.sources.lake import read_events, read_recommendations, scan_lake_files, write_recommendations
from listenlake.sources.topic import read_topic_table
from listenlake.streaming.ingest import decode_events, json_lines, message_text

LAKE = "listen_events"
TOPIC = "topic_messages"
LISTING = "lake_files"
RECOMMENDATIONS = "stored_recommendations"

# Logical time of the daily run evaluated when a caller passes none; schedulers pass their own.
DEFAULT_RUN_TIME = datetime(2026, 3, 31, 0, 0, 0, tzinfo=timezone.utc)

# Plays before this time train the recommender that is evaluated on the later ones.
DEFAULT_CUTOFF = datetime(2026, 3, 23, 0, 0, 0, tzinfo=timezone.utc)


# ---------------------------------------------------------------- readers


def lake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events table: declared schema over the lake, committed files only."""
    use_utc(spark)
    return read_events(spark, table_path(data_dir, LAKE))


def adhoc_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the lake's Parquet files, committed or not, with the schema the files carry."""
    use_utc(spark)
    return scan_lake_files(spark, table_path(data_dir, LAKE))


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The object listing of the lake bucket."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, LISTING)).select("path", "length", "modificationTime")


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived topic records, as a batch."""
    use_utc(spark)
    return read_topic_table(spark, table_path(data_dir, TOPIC))


def recommendations_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published recommendations with their declared five columns."""
    use_utc(spark)
    return read_recommendations(spark, table_path(data_dir, RECOMMENDATIONS))


def listens(spark: SparkSession, data_dir: str, drop_anonymous: bool = False) -> DataFrame:
    """The listens fact over the lake."""
    return staging.fct_listens(lake_scan(spark, data_dir), drop_anonymous)


def play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listener-by-song play-count matrix over the lake."""
    return marts.user_play_counts(listens(spark, data_dir))


# ---------------------------------------------------------------- staging


def fill_null_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lake row with NULL text read as '' and NULL numbers as 0."""
    return staging.fill_defaults(lake_scan(spark, data_dir))


def play_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays of the lake with NULLs read as defaults; anonymous plays kept."""
    return staging.plays(lake_scan(spark, data_dir))


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view: plays with parsed event and sign-up times."""
    return staging.stg_events(lake_scan(spark, data_dir))


def fct_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listens fact: plays with a hashed id, the event second and renamed keys."""
    return listens(spark, data_dir)


def fct_listens_known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listens fact without anonymous plays (userId NULL or '')."""
    return listens(spark, data_dir, drop_anonymous=True)


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lake row's event and sign-up times, parsed leniently."""
    return staging.event_times(lake_scan(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """An unordered five-row preview of the lake."""
    return reports.preview(lake_scan(spark, data_dir), n=5)


def events_flow_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five unordered lake rows of time, artist, song and first name, to see data arriving."""
    return reports.preview(lake_scan(spark, data_dir), ["ts", "artist", "song", "firstName"], n=5)


def stg_events_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five unordered rows of the staging view, to inspect a model build."""
    return reports.preview(stg_events(spark, data_dir), n=5)


# ---------------------------------------------------------------- marts and reports


def mart_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist: plays, distinct listeners and minutes played."""
    return marts.artist_stats(listens(spark, data_dir))


def mart_hourly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: listens and distinct listeners."""
    return marts.hourly_trends(listens(spark, data_dir))


def mart_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: plays, distinct listeners and city."""
    return marts.location_stats(listens(spark, data_dir))


def mart_user_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per listener, title and artist."""
    return play_counts(spark, data_dir)


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total listens and exact distinct songs, artists, listeners and sessions."""
    return reports.overview(listens(spark, data_dir))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten artists with the most plays."""
    return reports.top_artists(mart_top_artists(spark, data_dir))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten locations with the most plays."""
    return reports.top_locations(mart_location_stats(spark, data_dir))


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly series in time order."""
    return reports.hourly_series(mart_hourly_trends(spark, data_dir))


def mart_display_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the four marts with its place in the mart's display order, from 1."""
    fact = listens(spark, data_dir)
    return reports.display_positions({name: build(fact) for name, build in marts.MARTS.items()})


def artist_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top artists' three metrics in long form."""
    return reports.artist_metrics(top_artists(spark, data_dir))


def hourly_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly series' two metrics in long form."""
    return reports.hourly_metrics(mart_hourly_trends(spark, data_dir))


def location_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top locations' two metrics in long form."""
    return reports.location_metrics(top_locations(spark, data_dir))


def spot_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot check: five artists with the most plays."""
    return reports.spot_artists(mart_top_artists(spark, data_dir))


def spot_latest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot check: five latest hours with their listens."""
    return reports.spot_hours(mart_hourly_trends(spark, data_dir))


def spot_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot check: five locations with the most plays."""
    return reports.spot_locations(mart_location_stats(spark, data_dir))


def spot_top_user_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot check: five largest cells of the listener-by-song matrix."""
    return reports.spot_pairs(play_counts(spark, data_dir))


def recommended_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners with published recommendations, in text order."""
    return reports.recommended_users(recommendations_scan(spark, data_dir))


def user_recommendations(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """One listener's published list (the first listener when none is given)."""
    return reports.user_recommendations(recommendations_scan(spark, data_dir), user_id)


# ---------------------------------------------------------------- recommender


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners with at least three plays."""
    return recommend.active_users(play_counts(spark, data_dir))


def active_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play-count rows of active listeners: the training input."""
    fact = listens(spark, data_dir)
    return recommend.active_interactions(marts.user_play_counts(fact), users=recommend.active_listeners(fact))


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every title, the ten titles that share most of its known listeners."""
    checkpoint_root(spark)
    return similar.similar_songs(fct_listens_known_users(spark, data_dir))


def recommend_new_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten titles for every known listener with too few plays for the recommender."""
    known = fct_listens_known_users(spark, data_dir)
    return newcomers.recommend_new_listeners(newcomers.new_listeners(lake_scan(spark, data_dir)), known, similar_songs(spark, data_dir))


def predict_quiet_listeners(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The chance that each listener stays away in the week after the cutoff, and whether it was so."""
    return churn.predict_quiet_listeners(lake_scan(spark, data_dir), cutoff)


def evaluate_recommender(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Train on plays before the cutoff and measure how well the lists foretell later ones."""
    return evaluate.evaluate_recommender(listens(spark, data_dir), cutoff)


def song_artist_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct title and artist pairs among active listeners' rows."""
    return recommend.song_artists(active_interactions(spark, data_dir))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids for active listeners and their titles."""
    return recommend.index_labels(active_interactions(spark, data_dir))


def encode_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active interactions with listener and title ids and a float rating."""
    interactions = recommend.training_interactions(play_counts(spark, data_dir))
    return recommend.encode_interactions(interactions, recommend.index_labels(interactions))


def _trained(spark: SparkSession, data_dir: str):
    interactions = recommend.training_interactions(play_counts(spark, data_dir))
    labels = recommend.index_labels(interactions)
    model = recommend.train_als(recommend.encode_interactions(interactions, labels))
    return model, labels


def train_implicit_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned factors: one row per listener and per title with its label and factor vector."""
    model, labels = _trained(spark, data_dir)
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").alias("idx"), "features")
    items = model.itemFactors.select(F.lit("song").alias("kind"), F.col("id").alias("idx"), "features")
    return users.unionByName(items).join(labels, ["kind", "idx"], "left").select("kind", "idx", "label", "features")


def score_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every trained listener, the ten best-scoring title ids with scores."""
    model, _ = _trained(spark, data_dir)
    return recommend.flatten_recommendations(recommend.top_items(model))


def training_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning gate: fewer than 100 training rows."""
    return quality.check_training_size(active_interactions(spark, data_dir))


def recommend_songs(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Train on active listeners' play counts and publish their ranked recommendations.

    The interactions mart is published and read back as a table, the model
    is trained with a fixed seed, and the result overwrites the output folder
    (a fresh folder under the checkpoint root unless given).  Returns the
    published rows as read back.
    """
    use_utc(spark)
    root = work_dir(spark, "recommend")
    db = "listenlake_recommend"
    catalog.create_database(spark, db, f"{root}/db")
    fact = listens(spark, data_dir)
    catalog.publish_table(marts.user_play_counts(fact), db, "mart_user_play_counts", f"{root}/mart_user_play_counts")
    counts = catalog.read_mart(spark, "mart_user_play_counts", db)
    interactions = recommend.training_interactions(counts, checkpoint=False)
    target = output or f"{root}/recommendations"
    recommend.recommend_and_write(interactions, target)
    return read_recommendations(spark, target)


def publish_recommendations(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish the stored recommendations to a folder by overwrite and read them back."""
    target = output or f"{work_dir(spark, 'publish')}/recommendations"
    write_recommendations(recommendations_scan(spark, data_dir), target)
    return read_recommendations(spark, target)


# ---------------------------------------------------------------- gates


def list_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects under the lake's data folder with size and modification time."""
    return files_in_folder(listing(spark, data_dir), "data")


def freshness_gate(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Blocking gate: a Parquet file reached the data folder in the 24 hours before ``now``."""
    return quality.check_freshness(listing(spark, data_dir), now)


def events_nonempty_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocking gate: the events table has rows; the direct file count is reported beside it."""
    return quality.check_events(lake_scan(spark, data_dir), adhoc_file_scan(spark, data_dir))


def recommendations_output_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocking gate: the recommendations folder holds a Parquet file."""
    return quality.check_output(listing(spark, data_dir))


def model_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of both views and all four marts."""
    events = lake_scan(spark, data_dir)
    fact = staging.fct_listens(events)
    models = {"stg_events": staging.stg_events(events), "fct_listens": fact}
    models.update({name: build(fact) for name, build in marts.MARTS.items()})
    return quality.check_models(models)


def lost_offset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of topic offsets that never arrived."""
    return lost_offsets(topic(spark, data_dir))


# ---------------------------------------------------------------- lake upkeep


def compact_lake(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite the lake by event day and move its catalog view to the new files; returns what the view shows."""
    use_utc(spark)
    root = work_dir(spark, "compact")
    lake, target, view = table_path(data_dir, LAKE), target or f"{root}/lake", "`lake_upkeep`.`lake_events`"
    catalog.create_database(spark, "lake_upkeep", f"{root}/db")
    compaction.point_view(spark, view, lake)
    compaction.compact_lake(spark, lake, target)
    compaction.point_view(spark, view, target)
    return spark.table(view)


def forget_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake without personal data of listeners who cancelled, as its catalog view shows it.

    The new lake and the recommendations without them go to a fresh folder.
    """
    use_utc(spark)
    root, view = work_dir(spark, "forget"), "`lake_upkeep`.`private_events`"
    catalog.create_database(spark, "lake_upkeep", f"{root}/db")
    upkeep.forget_listeners(spark, table_path(data_dir, LAKE), f"{root}/lake", view, table_path(data_dir, RECOMMENDATIONS), f"{root}/recommendations")
    return spark.table(view)


# ---------------------------------------------------------------- ingest transforms (batch)


def keep_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic payloads that start with '{', as text."""
    return json_lines(message_text(topic(spark, data_dir)))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic payload decoded into the eighteen event fields, with no line filter."""
    return decode_events(message_text(topic(spark, data_dir)))
