-- Request, answer and payment side by side.
SELECT
    inv_id, inv_id[8:23] AS forwarded_inv_id, vendor, inv_key, request.amount, currency,
    due_ts::DATE AS due_date,
    ({{run_date}} - due_date)::INT AS days_past_due,
    request.file_ts::DATE AS forwarded_date,
    ({{run_date}} - forwarded_date)::INT AS days_since_forwarded,
    format('Filename: {} - ISA: {}', request.file_name, request.isa) AS forwarded_info,
    if(answer.file_name IS NULL, 'NO', 'YES') AS post_received,
    answer.file_ts::DATE AS post_date,
    result_type,
    if(
        lower(rtrim(result_type, ' ')) = 'reject',
        if(payment.file_name IS NULL, result_type || ' - ' || answer.error_message, 'Accept'),
        result_type
    ) AS post_action,
    format('Filename: {} - ISA: {}', answer.file_name, answer.isa) AS post_info,
    if(payment.file_name IS NULL, 'NO', 'YES') AS close_received,
    check_num,
    payment.file_ts::DATE AS close_date,
    format('Filename: {} - ISA: {}', payment.file_name, answer.isa) AS close_info,
    payment.error_message AS issue_details
FROM {{past_due_requests}} AS request
LEFT JOIN {{resolved_post_confirmations}} AS answer USING (inv_id)
LEFT JOIN {{resolved_close_confirmations}} AS payment USING (inv_id)
