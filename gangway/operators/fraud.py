"""Link accounts through shared browsers or cards to detect households and fraud rings."""

from pyspark.sql import DataFrame

from gangway.functions.cards import normalize_card_number, is_valid_number
from gangway.operators.payments import extract_card_uses
from gangway.primitives.graph import assign_components, find_nearest_sources
from gangway.primitives.joins import lookup_join


def extract_account_tokens(
    accounts: DataFrame, auth_events: DataFrame, payment_attempts: DataFrame
) -> DataFrame:
    """Return (`node`, `token`) pairs linking each account to the browsers it signed in on and the valid cards it tried."""
    browser_tokens = auth_events.where("action = 'sign_in'").selectExpr(
        "uid", "concat('browser:', client_id) AS token"
    )
    valid_attempts = payment_attempts.where(
        is_valid_number(normalize_card_number("card_number"))
    )
    card_tokens = extract_card_uses(valid_attempts).selectExpr(
        "uid", "concat('card:', base64(card)) AS token"
    )
    tokens = browser_tokens.unionByName(card_tokens).distinct()
    return lookup_join(tokens, accounts.select("uid"), "uid", "left_semi").selectExpr(
        "uid AS node", "token"
    )


def group_linked_accounts(accounts: DataFrame, tokens: DataFrame) -> DataFrame:
    """Assign each account to its connected component, identified by the component's smallest uid."""
    return assign_components(accounts.selectExpr("uid AS node"), tokens).toDF(
        "uid", "group_uid", "group_size"
    )


def compute_risk_distance(
    accounts: DataFrame, tokens: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return the accounts connected to one that has an alert, with the `nearest_suspect` and its distance in `hops`."""
    suspects = accounts.join(
        alerts.select("uid").distinct(), "uid", "left_semi"
    ).selectExpr("uid AS node")
    return find_nearest_sources(tokens, suspects).selectExpr(
        "node AS uid", "hops", "source AS nearest_suspect"
    )
