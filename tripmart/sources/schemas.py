"""Declared schemas of the operational source tables and the weather report body."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _TS, _DB = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType(), T.DoubleType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS = {
    "stations": _schema(("stationid", _L), ("objectid", _S), ("stationnr", _S), ("type", _S), ("street", _S),
                        ("number", _S), ("zipcode", _S), ("district", _S), ("gpscoord", _S),
                        ("additionalinfo", _S), ("labelid", _L), ("cityid", _L)),
    "lock_slots": _schema(("lockid", _L), ("stationid", _L), ("stationlocknr", _I)),
    "vehicles": _schema(("vehicleid", _L), ("serialnumber", _S), ("bikelotid", _L), ("vehicletype", _S),
                        ("city", _S), ("lastmaintenanceon", _TS)),
    "bikelots": _schema(("bikelotid", _L), ("deliverydate", _D), ("biketypeid", _L)),
    "bike_types": _schema(("biketypeid", _L), ("biketypedescription", _S), ("wheel_size_inch", _I)),
    "riders": _schema(("userid", _L), ("name", _S), ("email", _S), ("street", _S), ("number", _S),
                      ("zipcode", _S), ("city", _S), ("country_code", _S)),
    "subscriptions": _schema(("subscriptionid", _L), ("userid", _L), ("subscriptiontypeid", _I), ("validfrom", _D)),
    "bike_rides": _schema(("rideid", _L), ("starttime", _TS), ("endtime", _TS), ("startlockid", _L),
                          ("endlockid", _L), ("subscriptionid", _L), ("vehicleid", _L), ("startpoint", _S),
                          ("endpoint", _S)),
    "vehicle_service": _schema(("vehicleid", _L), ("inserviceon", _D), ("retiredon", _D)),
    "lock_service": _schema(("lockid", _L), ("installedon", _D), ("removedon", _D)),
    "weather_files": _schema(("path", _S), ("body", _S)),
    "address_changes": _schema(("userid", _L), ("street", _S), ("number", _S), ("zipcode", _S), ("city", _S),
                               ("country_code", _S), ("changed_at", _TS)),
}

# Key column of each keyed source table (its first column).
SOURCE_KEYS = {name: schema.fields[0].name for name, schema in SOURCE_SCHEMAS.items() if name != "address_changes"}

# The parts of an hourly weather report body that the loads use; other fields are ignored.
# `_corrupt` receives the raw text of bodies that do not parse.
WEATHER_BODY_SCHEMA = T.StructType([
    T.StructField("weather", T.ArrayType(T.StructType([T.StructField("main", _S)]))),
    T.StructField("main", T.StructType([T.StructField("temp", _DB)])),
    T.StructField("rain", _S),
    T.StructField("_corrupt", _S),
])

BIKE_TYPE_DOC = T.StructType([T.StructField("biketypeid", _L), T.StructField("biketypedescription", _S),
                              T.StructField("wheel_size_inch", _I)])
BIKE_LOT_DOC = T.StructType([T.StructField("bikelotid", _L), T.StructField("deliverydate", _D),
                             T.StructField("bike_type", T.ArrayType(BIKE_TYPE_DOC))])
VEHICLE_DOC = T.StructType([T.StructField("vehicleid", _L), T.StructField("serialnumber", _S),
                            T.StructField("bike_lot", T.ArrayType(BIKE_LOT_DOC))])
RIDE_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("rideid", _L), T.StructField("startpoint", _S), T.StructField("endpoint", _S),
    T.StructField("starttime", _TS), T.StructField("endtime", _TS),
    T.StructField("vehicle_info", T.ArrayType(VEHICLE_DOC)),
])


# The star schema's tables, with their declared types (lengths are checked by the constraint check).
STAR_SCHEMAS = {
    "dim_date": T.StructType([T.StructField("date_sk", _L, False), T.StructField("date", _D),
                              *[T.StructField(c, T.ShortType(), False) for c in ("day_of_month", "month", "year",
                                                                                  "day_of_week", "day_of_year")],
                              T.StructField("weekday", _S), T.StructField("month_name", _S),
                              T.StructField("quarter", T.ShortType(), False)]),
    "dim_weather": T.StructType([T.StructField("weather_sk", _L, False), T.StructField("weather_type", _S),
                                 T.StructField("weather_description", _S)]),
    "dim_clients": T.StructType([T.StructField("client_sk", _L, False), T.StructField("clientid", _L, False),
                                 T.StructField("name", _S), T.StructField("email", _S), T.StructField("address", _S),
                                 T.StructField("country_code", _S), T.StructField("subscription_type", _S),
                                 T.StructField("scd_start", _D, False), T.StructField("scd_end", _D),
                                 T.StructField("scd_version", _I, False), T.StructField("scd_active", T.BooleanType(), False),
                                 T.StructField("last_ride_date", _D)]),
    "dim_locks": T.StructType([T.StructField("lock_sk", _L, False), T.StructField("lockid", _L),
                               T.StructField("station_lock_nr", _I), T.StructField("station_address", _S),
                               T.StructField("station_zipcode", _S), T.StructField("station_district", _S),
                               T.StructField("station_coordinates", _S), T.StructField("station_type", _S)]),
    "fact_rides": T.StructType([*[T.StructField(c, _L, False) for c in ("ride_sk", "date_sk", "weather_sk", "client_sk",
                                                                          "start_lock_sk", "end_lock_sk")],
                                T.StructField("duration", T.DayTimeIntervalType(0, 3), False),
                                T.StructField("distance", T.DecimalType(10, 2))]),
}
