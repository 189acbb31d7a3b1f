"""Reference SQL for the batch linking and supplier scorecard jobs."""

from siftline.plans.extraction_sql import MAINTENANCE_FACTS

_INPUTS = f"""
WITH findings AS (SELECT log_id, downtime_hours, component_batch_id AS batch_id FROM ({MAINTENANCE_FACTS})),
     parts AS (SELECT component_id, supplier, upper(trim(batch_id)) AS batch_id FROM components)"""

FINDINGS_LINKED_TO_BATCHES = f"""{_INPUTS}
SELECT log_id, batch_id,
       CASE WHEN batch_id IS NULL THEN 'no_batch' WHEN count(component_id) = 0 THEN 'unknown_batch'
            ELSE 'linked' END AS link_status,
       count(component_id) AS component_count,
       string_agg(DISTINCT supplier, '; ' ORDER BY supplier) AS suppliers
FROM findings LEFT JOIN parts USING (batch_id)
GROUP BY log_id, batch_id"""

SUPPLIER_QUALITY_SCORECARD = f"""{_INPUTS}
SELECT supplier, component_count, count(log_id) AS finding_count, count(DISTINCT batch_id) AS batches_affected,
       coalesce(sum(downtime_hours) FILTER (isfinite(downtime_hours) AND downtime_hours >= 0), 0) AS downtime_hours,
       count(log_id) / component_count AS findings_per_component
FROM (SELECT supplier, count(*) AS component_count FROM parts WHERE supplier IS NOT NULL GROUP BY supplier)
LEFT JOIN (SELECT DISTINCT supplier, findings.* FROM findings JOIN parts USING (batch_id)) USING (supplier)
GROUP BY supplier, component_count"""
