"""Business rules for log and snapshot codes, as expressions that never fail on dirty data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

APP, GAME = SEGMENTS = ("app", "game")

# Values of device_log.oper_event.
INSTALL_CODE = 1
LAUNCH_CODE = 3

# Inclusive catalog category ranges per segment. The offline job treats all non-games as apps.
OFFLINE_GAME_CATEGORIES = (14, 31)
DAILY_APP_CATEGORIES = (1, 33)
DAILY_GAME_CATEGORIES = (34, 50)

# Values of store_apps.fcategoryid and package_map.fstatus.
STORE_APP_CATEGORY = 1
STORE_GAME_CATEGORY = 2
ACTIVE_STATUS = 1

# Values of store_log.event_name, its page attribute and store_log.app_name.
INSTALL_EVENT = "install_status"
PAGE_EVENT = "update_page_params"
DETAIL_PAGE = "detail"
STORE_CLIENT = "com.example.store"
GAMES_CLIENT = "com.example.games"

DEVICE_ID_LENGTH = 15


def offline_segment(category: Column) -> Column:
    """Map a catalog category to the offline job's segment; null only for a null category."""
    return F.when(category.between(*OFFLINE_GAME_CATEGORIES), GAME).when(
        category.isNotNull(), APP
    )


def daily_segment(category: Column) -> Column:
    """Map a catalog category to the daily job's segment, or null if outside both ranges."""
    is_app = category.between(*DAILY_APP_CATEGORIES)
    return F.when(is_app, APP).when(category.between(*DAILY_GAME_CATEGORIES), GAME)


def store_segment(category: Column) -> Column:
    """Map a store category to its segment, or null if it is neither apps nor games."""
    return F.when(category == STORE_APP_CATEGORY, APP).when(
        category == STORE_GAME_CATEGORY, GAME
    )


def client_serves_segment(client: Column, segment: Column) -> Column:
    """Check whether a client serves a segment: both for the store, games for the games client."""
    from_store = (client == STORE_CLIENT) & segment.isNotNull()
    return from_store | ((client == GAMES_CLIENT) & (segment == GAME))


def is_active_package(status: Column, package_id: Column) -> Column:
    """Check whether a package mapping row is active and has a non-null package id."""
    return (status == ACTIVE_STATUS) & package_id.isNotNull()


def device_id_status(device_id: Column) -> Column:
    """Validate a device id, returning ``valid`` or the first failure reason."""
    return (
        F.when(device_id.isNull(), "missing")
        .when(F.length(device_id) != DEVICE_ID_LENGTH, "bad_length")
        .when(device_id.rlike("[^0-9]"), "not_digits")
        .when(device_id == "0" * DEVICE_ID_LENGTH, "all_zero")
        .otherwise("valid")
    )


def is_valid_device(device_id: Column) -> Column:
    """Check whether a device id is 15 digits and not the all-zero placeholder."""
    return device_id_status(device_id) == "valid"


def equals_number(text: Column, number: int) -> Column:
    """Check whether ``text`` equals ``number`` in any decimal form (``01``, ``1.0``); never null."""
    # A plain cast would also accept Java numeric literals such as ``1f`` and ``0x1p0``.
    parsed = F.when(~text.rlike("[dDfFxX]"), text.try_cast("double"))
    return text.eqNullSafe(str(number)) | parsed.eqNullSafe(number)


def is_new_install(attributes: Column) -> Column:
    """Check whether an install event's attributes indicate a successful first install."""
    return equals_number(attributes["status"], 1) & equals_number(attributes["type"], 1)


def is_detail_page(attributes: Column) -> Column:
    """Check whether a page event's attributes indicate an app detail page."""
    return attributes["_page_"] == DETAIL_PAGE
