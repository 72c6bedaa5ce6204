"""DuckDB SQL stating what the reports return, for tests.

Each entry is a complete query over the raw tables registered as views under
their own names (meter_reads, service_points, weather_stations,
weather_hourly), for the default run: as-of 2026-12-31, 750-day lookback
(from 2024-12-11), the nine served sites, event start 2020-03-15 and a
30-day test window.  The SQL is written independently of the Spark code:
the geodesic distance is a recursive CTE, the degree-hour rounding is integer
arithmetic on tenths of a degree, and the two-feature least squares is the
closed form of the 2x2 normal equations (pseudo-inverse when singular).
The 52-feature fits have no SQL form here; tests check them by properties.
"""

from __future__ import annotations

HOURS = range(24)

# The nine served sites and the as-of window of the default run.
SITES = "('XLRA', 'XBRG', 'XLCC', 'XNOD', 'XMNE', 'XJKF', 'XHUG', 'XBMH', 'XMMI')"
START = "date '2024-12-11'"
AS_OF = "date '2026-12-31'"

# Degree-hour bases per site: (site, cooling-side base, heating-side base).
BASES = (
    "(values ('XLRA', 60, 70), ('XBRG', 65, 65), ('XLCC', 65, 65), ('XNOD', 60, 65),"
    " ('XMNE', 65, 70), ('XJKF', 60, 65), ('XHUG', 60, 65), ('XBMH', 60, 65),"
    " ('XMMI', 60, 65)) as b(site, cool, heat)"
)

USAGE = f"""usage as (
  select contract_account_id as account_id, company_code as opco, meter_number,
         usage * multiplier as usage, meter_read_time as read_time
  from meter_reads
  where account_determination_code = 'R' and meter_number is not null
    and meter_read_time between {START} and {AS_OF}
)"""

# The newest sound read of each meter and day.
SOUND = f"""sound as (
  select meter_number, meter_read_time as date, contract_account_id as read_account_id, usage * multiplier as kwh
  from meter_reads
  where account_determination_code = 'R' and meter_number is not null and usage >= 0 and usage <> 99999
    and multiplier is not null and meter_read_time between {START} and {AS_OF}
  qualify row_number() over (partition by meter_number, meter_read_time order by loaded_at desc, read_id desc) = 1
)"""

LOCATIONS = """locations as (
  select distinct contract_account_id as account_id, material_serial_number as meter_number,
         company_code, service_location_latitude as lat, service_location_longitude as long
  from service_points
  where material_serial_number in (select meter_number from meter_reads where meter_number is not null)
)"""

_PLAIN = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'"


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


PAIRS = f"""sites as (
  select site_id as airport, cast(latitude as decimal(16,10)) as lat2, cast(longitude as decimal(16,10)) as long2
  from weather_stations
  where site_id in {SITES} and latitude is not null and longitude is not null
),
usable as (
  select distinct account_id, meter_number,
         cast({_trim('lat')} as decimal(16,10)) as lat1, cast({_trim('long')} as decimal(16,10)) as long1
  from locations
  where regexp_matches({_trim('lat')}, {_PLAIN}) and regexp_matches({_trim('long')}, {_PLAIN})
),
pairs as (
  select distinct u.account_id, u.meter_number, s.airport, u.lat1, u.long1, s.lat2, s.long2
  from usable u cross join sites s
)"""


def _vincenty(src: str, keys: str, lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """CTEs ``v0`` .. ``dist`` computing column ``distance`` for rows of ``src``.

    One recursive row per (pair, evaluation); the last evaluation (converged,
    or the 101st) carries the sigma terms used for the distance.
    """
    f = "(1 / 298.257223563)"
    a, b = "cast(6378137.0 as double)", "cast(6356752.314245 as double)"
    return f"""v0 as (
  select {keys},
         radians(cast({lon2} as double) - cast({lon1} as double)) as big_l,
         atan2((1 - {f}) * sin(radians(cast({lat1} as double))), cos(radians(cast({lat1} as double)))) as u1,
         atan2((1 - {f}) * sin(radians(cast({lat2} as double))), cos(radians(cast({lat2} as double)))) as u2
  from {src}
),
it as (
  select {keys}, big_l, u1, u2, big_l as lam, -1 as n, false as done,
         0.0::double as ss, 0.0::double as cs, 0.0::double as sg, 0.0::double as csa, 0.0::double as c2sm
  from v0
  union all
  select {keys}, big_l, u1, u2,
         case when abs(lam_new - lam) < 1e-6 or n + 1 >= 100 then lam else lam_new end,
         n + 1, abs(lam_new - lam) < 1e-6 or n + 1 >= 100,
         ss_n, cs_n, sg_n, csa_n, c2sm_n
  from (
    select *,
           big_l + (1 - cc) * {f} * sa * (sg_n + cc * ss_n * (c2sm_n + cc * cs_n * (-1 + 2 * c2sm_n * c2sm_n))) as lam_new
    from (
      select *, {f} / 16 * csa_n * (4 + {f} * (4 - 3 * csa_n)) as cc
      from (
        select *, case when csa_n = 0 then 0.0 else cs_n - 2 * sin(u1) * sin(u2) / csa_n end as c2sm_n
        from (
          select *, 1 - sa * sa as csa_n
          from (
            select *, atan2(ss_n, cs_n) as sg_n,
                   case when ss_n = 0 then 0.0 else cos(u1) * cos(u2) * sin(lam) / ss_n end as sa
            from (
              select {keys}, big_l, u1, u2, lam, n, done,
                     sqrt(power(cos(u2) * sin(lam), 2)
                          + power(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) as ss_n,
                     sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) as cs_n
              from it where not done
            )
          )
        )
      )
    )
  )
),
fin as (
  select {keys}, ss, cs, sg, c2sm,
         csa * ({a} * {a} - {b} * {b}) / ({b} * {b}) as usq
  from it where done
),
dist as (
  select {keys},
         cast({b} * (1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq))))
              * (sg - (usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))) * ss
                 * (c2sm + (usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))) / 4
                    * (cs * (-1 + 2 * c2sm * c2sm)
                       - (usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))) / 6 * c2sm
                         * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm))))
              * 0.000621371 as decimal(16,10)) as distance
  from fin
)"""


PAIR_DISTANCE = _vincenty(
    "pairs", "account_id, meter_number, airport", "lat1", "long1", "lat2", "long2"
)

NEAREST = f"""nearest as (
  select account_id, meter_number, airport, distance from (
    select *, rank() over (partition by account_id, meter_number order by distance) as rk from dist
  ) where rk = 1
)"""

NEAREST_UNIQUE = f"""nearest_unique as (
  select account_id, meter_number, airport, distance from (
    select *, row_number() over (partition by account_id, meter_number order by distance, airport) as rk from dist
  ) where rk = 1
)"""

HOURLY = f"""hourly as (
  select distinct site_id as airport, cast(date_hr_lwt as date) as date, hour(date_hr_lwt) as hour,
         date_hr_lwt as date_hour, surf_temp_fht as temp
  from weather_hourly
  where site_id in {SITES} and date_hr_lwt >= timestamp '2024-12-11 00:00:00'
),
counted as (
  select *, count(*) over (partition by airport, date) as hour_cnt from hourly
)"""


def _cell(diff_tenths: str, when: str) -> str:
    """(diff in tenths)/hour_cnt rounded half up to 2 decimals, 0 unless ``when``."""
    return (
        f"case when temp is not null and {when} "
        f"then ((2 * ({diff_tenths}) * 10 + hour_cnt) // (2 * hour_cnt)) / 100.0 else 0.0 end"
    )


_T10 = "cast(round(temp * 10) as bigint)"

DEGREE_HOURS = f"""degree as (
  select c.airport, c.date, c.hour, c.temp, c.hour_cnt,
         {_cell(f'b.cool * 10 - {_T10}', f'{_T10} < b.cool * 10')} as cdd,
         {_cell(f'{_T10} - b.heat * 10', f'{_T10} > b.heat * 10')} as hdd
  from counted c left join {BASES} on c.airport = b.site
)"""

_WIDE_CELLS = ",\n         ".join(
    f"max(case when hour = {h} then hdd end) as HDD_HOUR_{h}, max(case when hour = {h} then cdd end) as CDD_HOUR_{h}"
    for h in HOURS
)

WIDE = f"""picked as (
  select * from (
    select *, row_number() over (partition by airport, date, hour order by temp asc nulls last) as rk from degree
  ) where rk = 1
),
wide as (
  select airport, date,
         {_WIDE_CELLS}
  from picked group by airport, date
)"""

_HDD_SUM = " + ".join(f"HDD_HOUR_{h}" for h in HOURS)
_CDD_SUM = " + ".join(f"CDD_HOUR_{h}" for h in HOURS)
_WIDE_COLS = ", ".join(f"w.HDD_HOUR_{h}, w.CDD_HOUR_{h}" for h in HOURS)
_ALL_WIDE = [f"{k}_HOUR_{h}" for h in HOURS for k in ("HDD", "CDD")]

HOLIDAYS = """years as (select * from (values (2025), (2026)) as t(y)),
holidays as (
  select make_date(y, 5, 31) - cast(isodow(make_date(y, 5, 31)) - 1 as integer) as d from years
  union select make_date(y, 9, 1) + cast((8 - isodow(make_date(y, 9, 1))) % 7 as integer) from years
  union select make_date(y, 11, 22) + cast((11 - isodow(make_date(y, 11, 22))) % 7 as integer) from years
  union select cast(unnest(generate_series(make_date(y - 1, 12, 25), make_date(y, 1, 1), interval 1 day)) as date) from years
)"""

_FLAGS = """cast(case when dayofweek({d}) in (0, 6) then 1 else 0 end as int) as weekend,
         cast(case when {d} in (select d from holidays) then 1 else 0 end as int) as holiday,
         cast(case when {o} in ('EGS', 'ELL', 'ENO', 'ETI') and {d} between date '2026-08-15' and date '2026-11-15' then 1 else 0 end as int) as hurricane,
         cast(case when {d} > date '2020-03-15' then 1 else 0 end as int) as covid"""


def _training(nearest: str, on: str) -> str:
    return f"""training as (
  select u.meter_number, u.account_id, u.opco, u.usage, w.airport, w.date,
         {_WIDE_COLS},
         {_FLAGS.format(d='w.date', o='u.opco')}
  from usage u join {nearest} n on {on}
  join wide w on w.airport = n.airport and w.date = u.read_time
)"""


TRAINING = _training("nearest", "u.meter_number = n.meter_number")
TRAINING_CLEAN = _training(
    "nearest_unique", "u.meter_number = n.meter_number and u.account_id = n.account_id"
)

_TRAINING_COLS = ["meter_number", "account_id", "opco", "usage", "airport", "date", *_ALL_WIDE,
                  "weekend", "holiday", "hurricane", "covid"]
_COMPLETE = " and ".join(f"{c} is not null" for c in _TRAINING_COLS)

SPLIT = f"""cut as (select max(date) as max_date, max(date) - 30 as cutoff from training),
train as (select t.* from training t, cut where t.date < cut.cutoff),
test as (select t.* from training t, cut where t.date >= cut.cutoff),
complete_train as (select * from train where {_COMPLETE}),
complete_test as (select * from test where {_COMPLETE})"""

# Two-feature least squares per meter from centred sums; the pseudo-inverse
# solution when the 2x2 Gram matrix is singular (rank 1: b = G c / trace(G)^2).
TWO_FEATURE_FIT = f"""day_rows as (
  select *, {_HDD_SUM} as hdd_day, {_CDD_SUM} as cdd_day from complete_train
),
sums as (
  select meter_number, count(*) as n, avg(usage) as my, avg(hdd_day) as m1, avg(cdd_day) as m2,
         var_pop(hdd_day) * count(*) as s11, var_pop(cdd_day) * count(*) as s22,
         covar_pop(hdd_day, cdd_day) * count(*) as s12,
         covar_pop(hdd_day, usage) * count(*) as s1y, covar_pop(cdd_day, usage) * count(*) as s2y
  from day_rows group by meter_number
),
solved as (
  select *,
    case when s11 * s22 - s12 * s12 > 1e-9 * s11 * s22 and s11 > 0 and s22 > 0
         then (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12)
         when s11 + s22 > 0 then (s11 * s1y + s12 * s2y) / ((s11 + s22) * (s11 + s22))
         else 0.0 end as b1,
    case when s11 * s22 - s12 * s12 > 1e-9 * s11 * s22 and s11 > 0 and s22 > 0
         then (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12)
         when s11 + s22 > 0 then (s12 * s1y + s22 * s2y) / ((s11 + s22) * (s11 + s22))
         else 0.0 end as b2
  from sums
),
fits2 as (
  select meter_number, b1 as hdd_day, b2 as cdd_day, my - b1 * m1 - b2 * m2 as intercept, n as n_train
  from solved
),
forecast2 as (
  select t.meter_number, t.account_id, t.opco, t.airport, t.date, t.usage,
         f.intercept + f.hdd_day * ({_HDD_SUM.replace('HDD_HOUR', 't.HDD_HOUR')})
                     + f.cdd_day * ({_CDD_SUM.replace('CDD_HOUR', 't.CDD_HOUR')}) as forecasted_usage
  from complete_test t join fits2 f on f.meter_number = t.meter_number
)"""


def _with(*ctes: str) -> str:
    return "with recursive " + ",\n".join(ctes) + "\n"


_WEATHER = (HOURLY, DEGREE_HOURS, WIDE)
_SITES_CHAIN = (LOCATIONS, PAIRS, PAIR_DISTANCE)
_PIPELINE = (USAGE, *_SITES_CHAIN, NEAREST, *_WEATHER, HOLIDAYS, TRAINING, SPLIT)

REFERENCE_SQL: dict[str, str] = {
    "register_usage": _with(USAGE) + "select * from usage",
    "multi_account_meters": _with(USAGE) + """select meter_number, list_sort(list(distinct account_id)) as accounts,
       min(read_time) as first_date, max(read_time) as last_date
from usage group by meter_number having count(distinct account_id) >= 2""",
    "calendar_flags": _with(USAGE, HOLIDAYS) + f"""select opco, date, {_FLAGS.format(d='date', o='opco')}
from (select distinct opco, read_time as date from usage)""",
    "register_anomalies": """select meter_number, meter_read_time as date,
       case when usage < 0 then 'negative' else 'stuck' end as anomaly, count(distinct read_id) as n_reads
from meter_reads
where account_determination_code = 'R' and meter_number is not null and (usage < 0 or usage = 99999)
  and meter_read_time between date '2024-12-11' and date '2026-12-31'
group by all""",
    "reads_exact_dedup": "select distinct * from meter_reads",
    "reads_quarantine": """select *, case when meter_number is null then 'meter_missing'
                 when usage is null then 'usage_missing' else 'multiplier_missing' end as reason
from meter_reads where meter_number is null or usage is null or multiplier is null""",
    "meter_locations": _with(LOCATIONS) + "select * from locations",
    "site_locations": f"select site_id, latitude as lat, longitude as long from weather_stations where site_id in {SITES}",
    "coordinate_quarantine": _with(LOCATIONS) + f"""select account_id, meter_number, lat, long,
       case when lat is null or long is null then 'null'
            when {_trim('lat')} = '' or {_trim('long')} = '' then 'blank'
            else 'unparsable' end as reason
from locations
where lat is null or long is null
   or not regexp_matches({_trim('lat')}, {_PLAIN}) or not regexp_matches({_trim('long')}, {_PLAIN})""",
    "meter_site_pairs": _with(LOCATIONS, PAIRS) + "select * from pairs",
    "pair_distance": _with(*_SITES_CHAIN) + "select * from dist",
    "nearest_site": _with(*_SITES_CHAIN, NEAREST) + "select * from nearest",
    "nearest_site_unique": _with(*_SITES_CHAIN, NEAREST_UNIQUE) + "select * from nearest_unique",
    "station_distances": _with(
        """st as (select site_id, cast(latitude as decimal(16,10)) as lat, cast(longitude as decimal(16,10)) as long
  from weather_stations where latitude is not null and longitude is not null)""",
        """half as (select a.site_id as site_a, b.site_id as site_b, a.lat as lat_a, a.long as long_a,
  b.lat as lat_b, b.long as long_b from st a join st b on a.site_id < b.site_id)""",
        _vincenty("half", "site_a, site_b", "lat_a", "long_a", "lat_b", "long_b"),
    ) + "select site_a, site_b, distance from dist union all select site_b, site_a, distance from dist",
    "meters_without_site": _with(USAGE, *_SITES_CHAIN, NEAREST) + """select meter_number, count(*) as n_reads
from usage where meter_number not in (select meter_number from nearest) group by meter_number""",
    "hourly_temps": _with(HOURLY.split(",\ncounted")[0]) + "select * from hourly",
    "site_day_hour_counts": _with(HOURLY) + "select airport, date, count(*) as hour_cnt from hourly group by airport, date",
    "hourly_temps_with_count": _with(HOURLY) + "select * from counted",
    "degree_hours": _with(HOURLY, DEGREE_HOURS) + "select airport, date, hour, temp, cdd, hdd from degree",
    "degree_hours_wide": _with(*_WEATHER) + "select * from wide",
    "site_days_missing_hours": _with(HOURLY) + """select airport, date, cast(24 - count(distinct hour) as int) as missing_hours
from hourly group by airport, date having count(distinct hour) < 24""",
    "site_daily_degree_sums": _with(*_WEATHER) + f"""select airport, date, {_HDD_SUM} as hdd_day, {_CDD_SUM} as cdd_day from wide""",
    "training_table": _with(USAGE, *_SITES_CHAIN, NEAREST, *_WEATHER, HOLIDAYS, TRAINING) + "select * from training",
    "training_table_clean": _with(USAGE, *_SITES_CHAIN, NEAREST_UNIQUE, *_WEATHER, HOLIDAYS, TRAINING_CLEAN)
    + "select * from training",
    "site_daily_load": _with(USAGE, *_SITES_CHAIN, NEAREST_UNIQUE, *_WEATHER, HOLIDAYS, TRAINING_CLEAN)
    + f"""select airport, date, count(distinct meter_number) as n_meters, sum(usage) as total_kwh,
       any_value({_HDD_SUM}) as hdd_day, any_value({_CDD_SUM}) as cdd_day
from training group by airport, date""",
    "complete_rows": _with(USAGE, *_SITES_CHAIN, NEAREST, *_WEATHER, HOLIDAYS, TRAINING)
    + f"select * from training where {_COMPLETE}",
    "split_cutoff": _with(*_PIPELINE) + "select max_date, cutoff from cut",
    "train_rows": _with(*_PIPELINE) + "select * from train",
    "test_rows": _with(*_PIPELINE) + "select * from test",
    "model_identities": _with(*_PIPELINE)
    + "select distinct meter_number, account_id, opco, airport from complete_train",
    "meters_without_model": _with(*_PIPELINE) + f"""select meter_number, count(*) as n_rows,
       count(*) filter (where date < (select cutoff from cut)) as n_train
from training group by meter_number
having count(*) filter (where date < (select cutoff from cut) and {_COMPLETE}) = 0""",
    "meter_models_two_feature": _with(*_PIPELINE, TWO_FEATURE_FIT) + """select i.meter_number, i.account_id, i.opco, i.airport,
       f.hdd_day, f.cdd_day, f.intercept, f.n_train
from (select distinct meter_number, account_id, opco, airport from complete_train) i
join fits2 f on f.meter_number = i.meter_number""",
    "meter_forecast_two_feature": _with(*_PIPELINE, TWO_FEATURE_FIT) + "select * from forecast2",
    "meter_r2": _with(*_PIPELINE, TWO_FEATURE_FIT) + """select f.meter_number, f.intercept, f.hdd_day, f.cdd_day, f.n_train,
       coalesce(s.n_test, 0) as n_test,
       case when s.n_test is null or s.n_test < 2 then null
            when s.sst = 0 then case when s.sse = 0 then 1.0 else 0.0 end
            else 1 - s.sse / s.sst end as r2
from fits2 f left join (
  select meter_number, count(*) as n_test,
         sum((usage - forecasted_usage) * (usage - forecasted_usage)) as sse,
         var_pop(usage) * count(*) as sst
  from forecast2 group by meter_number
) s on s.meter_number = f.meter_number""",
}
