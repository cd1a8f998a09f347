"""Reproducible synthetic shop tables of any size.

Every value is derived from ``draw(seed, tag, key)``: the first 15 hex digits of
``md5('<seed>:<tag>:<key>')`` read as a number. A row's values depend only on its key,
never on how rows are split across tasks, so the same seed gives identical tables on any
cluster layout. Rows are produced on executors from ``spark.range`` and ``sequence``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.dates import as_date
from kassa.functions.ordering import number_rows
from kassa.schemas import ORDER_STATUSES

# Word lists for generated buyers: common Russian given names, patronymics, surnames
# and towns (male forms; the generator does not model grammatical gender).
FIRST_NAMES = [
    "Александр", "Алексей", "Андрей", "Антон", "Артём", "Борис", "Вадим", "Виктор",
    "Владимир", "Георгий", "Григорий", "Дмитрий", "Евгений", "Егор", "Иван", "Игорь",
    "Кирилл", "Константин", "Максим", "Михаил", "Николай", "Олег", "Павел", "Пётр",
    "Роман", "Сергей", "Степан", "Тимур", "Фёдор", "Юрий",
]
PATRONYMICS = [
    "Александрович", "Алексеевич", "Андреевич", "Борисович", "Викторович",
    "Владимирович", "Дмитриевич", "Евгеньевич", "Иванович", "Игоревич", "Михайлович",
    "Николаевич", "Олегович", "Павлович", "Петрович", "Сергеевич", "Юрьевич",
]
SURNAMES = [
    "Иванов", "Смирнов", "Кузнецов", "Попов", "Васильев", "Петров", "Соколов",
    "Михайлов", "Новиков", "Фёдоров", "Морозов", "Волков", "Алексеев", "Лебедев",
    "Семёнов", "Егоров", "Павлов", "Козлов", "Степанов", "Николаев", "Орлов", "Андреев",
    "Макаров", "Никитин", "Захаров", "Зайцев", "Соловьёв", "Борисов", "Яковлев",
    "Григорьев",
]
CITIES = [
    "Москва", "Санкт-Петербург", "Новосибирск", "Екатеринбург", "Казань",
    "Нижний Новгород", "Челябинск", "Самара", "Омск", "Ростов-на-Дону", "Уфа",
    "Красноярск", "Воронеж", "Пермь", "Волгоград", "Краснодар", "Саратов", "Тюмень",
    "Тольятти", "Ижевск", "Барнаул", "Ульяновск", "Иркутск", "Хабаровск", "Ярославль",
    "Владивосток", "Махачкала", "Томск", "Оренбург", "Кемерово",
]


def draw(seed: int | str, tag: str, *keys: Column) -> Column:
    """A uniform 60-bit non-negative number from the seed, a tag and key columns."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def uniform_int(seed, tag: str, lo: int, hi: int, *keys: Column) -> Column:
    """Uniform integer in ``lo..hi`` inclusive."""
    return (F.lit(lo) + F.pmod(draw(seed, tag, *keys), F.lit(hi - lo + 1))).cast("long")


def pick(words: list[str], seed, tag: str, *keys: Column) -> Column:
    """One of ``words``, uniformly."""
    idx = uniform_int(seed, tag, 1, len(words), *keys).cast("int")
    return F.element_at(F.array(*[F.lit(w) for w in words]), idx)


def generate_customers(spark: SparkSession, n: int = 100, *, seed=0, as_of=None) -> DataFrame:
    """Invented customers ``0..n-1``."""
    return customers_with_ids(spark.range(n), seed=seed, as_of=as_of)


def customers_with_ids(ids: DataFrame, *, seed=0, as_of=None) -> DataFrame:
    """An invented customer for each ``id``: a name, a town and a registration day within the
    730 days up to ``as_of``, all drawn from the seed and the id alone."""
    i = F.col("id")
    with_patronymic = uniform_int(seed, "has_patronymic", 0, 1, i) == 1
    name = F.when(
        with_patronymic,
        F.concat_ws(" ", pick(FIRST_NAMES, seed, "first", i), pick(PATRONYMICS, seed, "patronymic", i), pick(SURNAMES, seed, "surname", i)),
    ).otherwise(F.concat_ws(" ", pick(FIRST_NAMES, seed, "first", i), pick(SURNAMES, seed, "surname", i)))
    return ids.select(
        i.cast("long").alias("id"),
        name.alias("name"),
        pick(CITIES, seed, "city", i).alias("city"),
        F.date_sub(as_date(as_of), uniform_int(seed, "registered", 0, 730, i).cast("int")).alias("registered_at"),
    )


def generate_orders(
    spark: SparkSession, n: int = 500, n_customers: int = 100, *, seed=0, as_of=None
) -> DataFrame:
    """Orders ``0..n-1`` of customers ``0..n_customers-1``: uniform customer, a day within the 365
    days up to ``as_of``, and a uniform status."""
    i = F.col("id")
    return spark.range(n).select(
        i.cast("long").alias("id"),
        uniform_int(seed, "customer", 0, n_customers - 1, i).alias("customer_id"),
        F.date_sub(as_date(as_of), uniform_int(seed, "order_date", 0, 365, i).cast("int")).alias("order_date"),
        pick(list(ORDER_STATUSES), seed, "status", i).alias("status"),
    )


def generate_orders_for(customers: DataFrame, per_customer: int = 5, *, seed=0, as_of=None) -> DataFrame:
    """``per_customer`` orders on average for the customers with the distinct ids in ``customers``.

    Every order draws its customer from all of them, so some get many and some none. The ids may have
    gaps: they are numbered first, and an order draws a number. Null ids are left out.
    """
    ids = customers.select(F.col("id").alias("customer_id")).where("customer_id IS NOT NULL").distinct()
    numbered = number_rows(ids, ["customer_id"], "place")
    n = numbered.count()
    drawn = generate_orders(customers.sparkSession, n * per_customer, n, seed=seed, as_of=as_of)
    return (
        drawn.withColumnRenamed("customer_id", "place")
        .join(numbered, "place")
        .select("id", "customer_id", "order_date", "status")
    )


def generate_order_items(orders: DataFrame, n_sellable: int = 50, *, seed=0) -> DataFrame:
    """1..5 lines per distinct order id, uniform product in ``0..n_sellable-1`` (with
    replacement), quantity 1..3; ``line_no`` numbers an order's lines from 1."""
    o = F.col("order_id")
    ids = orders.select(F.col("id").alias("order_id")).where(o.isNotNull()).distinct()
    k = uniform_int(seed, "lines", 1, 5, o).cast("int")
    lines = ids.select("order_id", F.explode(F.sequence(F.lit(1), k)).alias("line_no"))
    ln = F.col("line_no")
    return lines.select(
        "order_id",
        ln.cast("long").alias("line_no"),
        uniform_int(seed, "product", 0, n_sellable - 1, o, ln).alias("product_id"),
        uniform_int(seed, "quantity", 1, 3, o, ln).alias("quantity"),
    )
