-- One row per draft row and checked column, with the value as text.
WITH tables AS (
    SELECT 'suppliers' AS table_name, concat(supplier_id) AS row_key, MAP {
        'supplier_id': supplier_id::VARCHAR, 'supplier_name': supplier_name, 'contact_name': contact_name,
        'address': address, 'contact_number': contact_number, 'email': email
    } AS cells
    FROM draft_suppliers
    UNION ALL
    SELECT 'orders', concat(order_ref), MAP {
        'order_ref': order_ref, 'supplier_id': supplier_id::VARCHAR, 'total_amount': abs(total_amount)::VARCHAR,
        'ord_description': ord_description, 'ord_status': ord_status
    }
    FROM draft_orders
    UNION ALL
    SELECT 'order_lines', concat(ord_line_seq, '|', order_ref, '|', order_ref_line_id), MAP {
        'ord_line_seq': ord_line_seq::VARCHAR, 'order_ref': order_ref, 'order_ref_line_id': order_ref_line_id::VARCHAR,
        'line_description': line_description, 'line_status': line_status, 'line_amount': abs(line_amount)::VARCHAR,
        'inv_reference': inv_reference
    }
    FROM draft_lines
    UNION ALL
    SELECT 'invoices', concat(inv_seq, '|', inv_reference), MAP {
        'inv_seq': inv_seq::VARCHAR, 'inv_reference': inv_reference, 'inv_status': inv_status,
        'inv_hold_reason': inv_hold_reason, 'inv_amount': abs(inv_amount)::VARCHAR, 'inv_description': inv_description
    }
    FROM draft_invoices
)
SELECT table_name, row_key, unnest(map_keys(cells)) AS name, unnest(map_values(cells)) AS value FROM tables
