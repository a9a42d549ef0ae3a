"""The typed ad log: 85 columns in a fixed order, and the device-id columns."""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 fields of one logged event, in line order, with their stored type:
# "s" string, "i" 32-bit int, "d" double.
LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "s"), ("advertisersid", "i"), ("adorderid", "i"), ("adcreativeid", "i"),
    ("adplatformproviderid", "i"), ("sdkversion", "s"), ("adplatformkey", "s"),
    ("putinmodeltype", "i"), ("requestmode", "i"), ("adprice", "d"), ("adppprice", "d"),
    ("requestdate", "s"), ("ip", "s"), ("appid", "s"), ("appname", "s"), ("uuid", "s"),
    ("device", "s"), ("client", "i"), ("osversion", "s"), ("density", "s"), ("pw", "i"),
    ("ph", "i"), ("long", "s"), ("lat", "s"), ("provincename", "s"), ("cityname", "s"),
    ("ispid", "i"), ("ispname", "s"), ("networkmannerid", "i"), ("networkmannername", "s"),
    ("iseffective", "i"), ("isbilling", "i"), ("adspacetype", "i"), ("adspacetypename", "s"),
    ("devicetype", "i"), ("processnode", "i"), ("apptype", "i"), ("district", "s"),
    ("paymode", "i"), ("isbid", "i"), ("bidprice", "d"), ("winprice", "d"), ("iswin", "i"),
    ("cur", "s"), ("rate", "d"), ("cnywinprice", "d"), ("imei", "s"), ("mac", "s"),
    ("idfa", "s"), ("openudid", "s"), ("androidid", "s"), ("rtbprovince", "s"),
    ("rtbcity", "s"), ("rtbdistrict", "s"), ("rtbstreet", "s"), ("storeurl", "s"),
    ("realip", "s"), ("isqualityapp", "i"), ("bidfloor", "d"), ("aw", "i"), ("ah", "i"),
    ("imeimd5", "s"), ("macmd5", "s"), ("idfamd5", "s"), ("openudidmd5", "s"),
    ("androididmd5", "s"), ("imeisha1", "s"), ("macsha1", "s"), ("idfasha1", "s"),
    ("openudidsha1", "s"), ("androididsha1", "s"), ("uuidunknow", "s"), ("userid", "s"),
    ("iptype", "i"), ("initbidprice", "d"), ("adpayment", "d"), ("agentrate", "d"),
    ("lomarkrate", "d"), ("adxrate", "d"), ("title", "s"), ("keywords", "s"), ("tagid", "s"),
    ("callbackdate", "s"), ("channelid", "s"), ("mediatype", "i"),
]

LOG_COLUMNS: list[str] = [name for name, _ in LOG_FIELDS]
NUM_LOG_FIELDS = len(LOG_FIELDS)

_TYPES = {"s": T.StringType(), "i": T.IntegerType(), "d": T.DoubleType()}

LOG_SCHEMA = T.StructType([T.StructField(n, _TYPES[k], True) for n, k in LOG_FIELDS])

# Device-id columns with the prefix each gets in an event's id list, in
# priority order: the raw ids, then their md5 forms, then their sha1 forms.
ID_PREFIXES: list[tuple[str, str]] = [
    ("imei", "IM:"), ("mac", "MC:"), ("idfa", "ID:"), ("openudid", "OD:"), ("androidid", "AOD:"),
    ("imeimd5", "IMM:"), ("macmd5", "MCM:"), ("idfamd5", "IDM:"), ("openudidmd5", "ODM:"),
    ("androididmd5", "AODM:"),
    ("imeisha1", "IMS:"), ("macsha1", "MCS:"), ("idfasha1", "IDS:"), ("openudidsha1", "ODS:"),
    ("androididsha1", "AODS:"),
]

# Device-id columns with the prefix of the single primary id, in the order the
# primary id is chosen.  Note that idfamd5 comes last among the md5 ids.
PRIMARY_ID_PREFIXES: list[tuple[str, str]] = [
    ("imei", "IM"), ("mac", "MC"), ("idfa", "ID"), ("openudid", "OD"), ("androidid", "AOD"),
    ("imeimd5", "MD5IM"), ("macmd5", "MD5MC"), ("openudidmd5", "MD5OD"),
    ("androididmd5", "MD5AOD"), ("idfamd5", "MD5ID"),
    ("imeisha1", "SHIM"), ("macsha1", "SHMC"), ("idfasha1", "SHID"), ("openudidsha1", "SHOD"),
    ("androididsha1", "SHAOD"),
]

ID_COLUMNS: list[str] = [c for c, _ in ID_PREFIXES]

# The eleven funnel metrics of every KPI report, in output order.
KPI_METRICS: list[str] = [
    "rawrequest", "validrequest", "adrequest", "joinbidding", "succbidding",
    "biddingsuccrate", "showcount", "clickcount", "clickrate", "adcost", "adconsumer",
]
