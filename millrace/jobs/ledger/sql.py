"""DuckDB reference queries for the ledger jobs."""

EDGES_CTE = """
edges AS MATERIALIZED (
    SELECT DISTINCT block_millis, input_key, o.output_pubkey_base58 AS output_key, o.output_satoshis AS satoshis
    FROM (SELECT block_millis, input_key, unnest(outputs) AS o
          FROM (SELECT *, unnest(inputs).input_pubkey_base58 AS input_key FROM coin_transactions))
    WHERE input_key IS NOT NULL AND output_key IS NOT NULL AND satoshis >= 0),
origin AS (SELECT input_key FROM edges ORDER BY satoshis DESC, input_key LIMIT 1)"""

TRACE_COIN_FLOWS_SQL = f"""
WITH RECURSIVE {EDGES_CTE},
walks (input_key, distance) AS (
    SELECT input_key, 0 FROM origin
    UNION SELECT output_key, distance + 1 FROM walks JOIN edges USING (input_key) WHERE distance + 1 < 2)
SELECT edges.*, min(distance) + 1 AS hop FROM edges JOIN walks USING (input_key) GROUP BY ALL"""

TEMPORAL_COIN_FLOWS_SQL = f"""
WITH RECURSIVE {EDGES_CTE},
arrivals (input_key, millis) AS (
    SELECT input_key, epoch_ms(TIMESTAMP '2022-02-10') FROM origin
    UNION SELECT output_key, block_millis FROM arrivals JOIN edges USING (input_key) WHERE millis <= block_millis)
SELECT input_key, output_key, count(*) AS num_edges, sum(satoshis)::BIGINT AS total_satoshis,
       min(block_millis) AS first_millis
FROM edges JOIN (SELECT input_key, min(millis) AS millis FROM arrivals GROUP BY ALL) USING (input_key)
WHERE millis <= block_millis GROUP BY ALL"""

BLOCK_SUMMARY_SQL = """
WITH transactions AS (SELECT DISTINCT * FROM coin_transactions),
blocks AS (
    SELECT block_id, make_timestamp(min(block_millis) * 1000) AS block_time, count(*) AS num_transactions,
           coalesce(sum(len(inputs)), 0)::BIGINT AS num_inputs, coalesce(sum(len(outputs)), 0)::BIGINT AS num_outputs,
           max(list_max([i.input_sequence_number FOR i IN inputs])) AS max_seq_number
    FROM transactions GROUP BY block_id),
paid AS (
    SELECT block_id, transaction_id, generate_subscripts(outputs, 1) - 1 AS place, unnest(outputs).output_satoshis AS s
    FROM transactions),
largest AS (
    SELECT block_id, (sum(s) OVER (PARTITION BY block_id))::BIGINT AS total_satoshis,
           transaction_id AS top_transaction_id, place::INT AS top_output_offset, s / 100000000 AS top_coins
    FROM paid WHERE s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY block_id ORDER BY s DESC, transaction_id, place) = 1)
SELECT * FROM blocks LEFT JOIN largest USING (block_id)"""

ADDRESS_STATEMENTS_SQL = """
WITH ledger AS (SELECT DISTINCT * FROM coin_transactions),
spends AS (
    SELECT entry.input_pubkey_base58 AS address, list(transaction_id ORDER BY block_millis, transaction_id) AS ids
    FROM (SELECT *, unnest(inputs) AS entry FROM ledger) GROUP BY address),
receipts AS (
    SELECT entry.output_pubkey_base58 AS address, list(transaction_id ORDER BY block_millis, transaction_id) AS ids,
           list(entry.output_satoshis ORDER BY block_millis, transaction_id, place) AS amounts
    FROM (SELECT *, unnest(outputs) AS entry, generate_subscripts(outputs, 1) AS place FROM ledger) GROUP BY address)
SELECT address, coalesce(spends.ids, []) AS spent_in, coalesce(receipts.ids, []) AS received_in,
       coalesce(amounts, []) AS received_satoshis
FROM spends FULL JOIN receipts USING (address) WHERE address IS NOT NULL"""
