-- The kept estimate events with the claim that each names.
SELECT
    arrival, enqueued_at, trace_id, field(payload, 'assignmentId') AS assignment_id,
    clean(field(payload, 'adm.coverageLoss.claimNumber')) AS claim_number
FROM kept_estimates
